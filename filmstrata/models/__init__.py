"""Imputation models that predict replacements for values that validation rules can only reject."""
