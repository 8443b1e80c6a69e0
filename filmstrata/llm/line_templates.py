"""Remove boilerplate lines by template, using a log-parsing tree built entirely from Spark expressions.

The tree follows He et al., "Drain: An Online Log Parsing Approach with Fixed Depth Tree" (2017), adapted
to be independent of input order:

1. Tokens containing a digit, ``@`` or ``/`` are masked as ``<*>`` up front.
2. Each line is routed to a leaf by its token count and then its leading tokens.
3. The remaining tokens are split into bands, and lines in a leaf that match on a band form a group. Lines
   that differ in fewer positions than there are bands therefore share a group without pairwise comparison.
   Each line is assigned to its largest group. Empty bands are skipped. Lines short enough to meet the
   similarity threshold on their leading tokens alone use the whole leaf as their group.
4. A group's pattern is the majority token at each position. Positions where a line differs from the
   pattern are variable fields.

A line that is too short or too variable to distinguish fields from fixed text is matched verbatim: it is
grouped only with lines that have identical tokens, which form its template. Only blank lines have no template.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmstrata.llm.corpus import join_annotations, deduplicate_by_key
from filmstrata.llm.words import split_words
from filmstrata.operators.joins import lookup_join
from filmstrata.session import materialize

WILDCARD = "<*>"

_VARIABLE_CHARACTER = "[0123456789@/]"


@dataclass(frozen=True)
class TemplateTreeConfig:
    """Tree shape and the thresholds a line must meet for its template to have variable fields."""

    leading_tokens: int = 2
    bands: int = 4

    min_tokens: int = 3
    """Lines with fewer tokens are matched verbatim."""

    min_fixed: int = 2
    """Lines with fewer unmasked tokens are matched verbatim; otherwise all numeric rows would look alike."""

    similarity: float = 0.6
    min_shared: int = 4
    """To be generalised, a line must match the pattern on this many fixed tokens and ``similarity`` of all its tokens.

    A short line only needs to match that fraction of its fixed tokens, subject to a minimum of ``min_fixed``.
    """


def find_recurring_lines(
    docs: DataFrame,
    min_docs: int = 3,
    config: TemplateTreeConfig = TemplateTreeConfig(),
) -> DataFrame:
    """Find the lines whose template occurs in at least ``min_docs`` documents.

    Returns ``doc_id``, ``line_no`` (zero-based), ``template``, and the template's document count (``n_docs``) and
    lowest document id (``first_doc``). Nulls and duplicate ids are handled as in ``drop_recurring_lines``.
    """
    return _find_recurring_lines(
        deduplicate_by_key(docs.select("doc_id", "text")), min_docs, config
    )


def drop_recurring_lines(
    docs: DataFrame,
    min_docs: int = 3,
    keep_first: bool = False,
    config: TemplateTreeConfig = TemplateTreeConfig(),
) -> DataFrame:
    """Remove recurring lines and return ``doc_id``, the cleaned ``text``, the original ``n_lines`` and ``n_dropped``.

    With ``keep_first``, each template's lines are kept in the document with the lowest id. Deduplicate whole
    documents first, or all of their lines will count as recurring.

    Lines are split on ``\\n`` and may be any length; retained lines are unchanged. Repeats within a document
    count once. Null text stays null and has zero lines; empty text has one. Null and duplicate ids are
    handled by ``deduplicate_by_key``. Empty input returns no rows.
    """
    texts = deduplicate_by_key(docs.select("doc_id", "text"))
    annotated = join_annotations(
        texts, _find_lines_to_drop(texts, min_docs, keep_first, config)
    )
    return annotated.withColumn("lines", F.split("text", "\n")).select(
        "doc_id",
        _remove_dropped_lines(F.col("text")).alias("text"),
        F.coalesce(F.array_size("lines"), F.lit(0)).cast("bigint").alias("n_lines"),
        F.coalesce(F.array_size("dropped"), F.lit(0)).cast("bigint").alias("n_dropped"),
    )


def strip_boilerplate(
    docs: DataFrame,
    min_docs: int = 3,
    keep_first: bool = False,
    config: TemplateTreeConfig = TemplateTreeConfig(),
) -> DataFrame:
    """Clean ``text`` as in ``drop_recurring_lines``, preserving all other columns."""
    docs = deduplicate_by_key(docs)
    packed = docs.select("doc_id", F.struct("*").alias("row"))
    annotated = join_annotations(
        packed,
        _find_lines_to_drop(
            docs.select("doc_id", "text"), min_docs, keep_first, config
        ),
    )
    stripped = F.col("row").withField("text", _remove_dropped_lines(F.col("row.text")))
    return annotated.withColumn("lines", F.split("row.text", "\n")).select(
        F.inline(F.array(stripped))
    )


def _find_lines_to_drop(
    texts: DataFrame, min_docs: int, keep_first: bool, config: TemplateTreeConfig
) -> DataFrame:
    """Return the line numbers to remove (``dropped``) for each affected ``doc_id``."""
    recurring = _find_recurring_lines(texts, min_docs, config)
    if keep_first:
        recurring = recurring.where(F.col("doc_id") != F.col("first_doc"))
    return recurring.groupBy("doc_id").agg(F.collect_list("line_no").alias("dropped"))


def _remove_dropped_lines(text: Column) -> Column:
    """Rebuild the text from ``lines``, excluding the line numbers in ``dropped``."""
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "dropped"
    )
    cleaned_text = F.array_join(
        F.transform(retained_indices, lambda index: F.get("lines", index)), "\n"
    )
    return F.when(F.col("dropped").isNull(), text).otherwise(cleaned_text)


def _find_recurring_lines(
    texts: DataFrame, min_docs: int, config: TemplateTreeConfig
) -> DataFrame:
    lines = materialize(
        _assign_largest_group(materialize(_hash_tree_paths(texts, config)), min_docs)
    )
    templates = materialize(_build_templates(texts, lines, config))
    labelled_lines = materialize(
        lookup_join(lines, templates.drop("template"), ["group", "variant"], "inner")
    )
    template_stats = labelled_lines.groupBy("digest").agg(
        F.count_distinct("doc_id").alias("n_docs"), F.min("doc_id").alias("first_doc")
    )
    template_lookup = templates.select("digest", "template").distinct()
    recurring_templates = template_stats.where(F.col("n_docs") >= min_docs).join(
        template_lookup.hint("merge"), "digest"
    )
    recurring_lines = lookup_join(
        labelled_lines, recurring_templates, ["digest"], "inner"
    )
    return recurring_lines.select(
        "doc_id", "line_no", "template", "n_docs", "first_doc"
    )


def _hash_tree_paths(texts: DataFrame, config: TemplateTreeConfig) -> DataFrame:
    """Reduce each non-blank line to a hash of its tokens (``variant``) and the hashes of its candidate ``groups``."""
    lines = texts.select(
        "doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    num_tokens = F.size("tokens")
    leaf = F.xxhash64(num_tokens, F.slice("tokens", 1, config.leading_tokens))
    num_trailing = F.greatest(num_tokens - config.leading_tokens, F.lit(0))

    def hash_band(band: int) -> Column:
        start, end = (
            F.floor(num_trailing / config.bands * boundary).cast("int")
            for boundary in (band, band + 1)
        )
        key = F.xxhash64(
            leaf,
            F.lit(band),
            F.slice("tokens", config.leading_tokens + start + 1, end - start),
        )
        return F.when(end > start, key)

    variant = F.xxhash64("tokens")
    groups = (
        F.when(F.col("verbatim"), F.array(variant))
        .when(config.leading_tokens / num_tokens >= config.similarity, F.array(leaf))
        .otherwise(F.array_compact(F.array(*map(hash_band, range(config.bands)))))
    )
    return _tokenize_lines(lines, config).select(
        "doc_id", "line_no", variant.alias("variant"), groups.alias("groups")
    )


def _assign_largest_group(paths: DataFrame, min_lines: int) -> DataFrame:
    """Assign each line to its largest group, dropping lines with no group of at least ``min_lines``."""
    members = paths.select(
        "doc_id", "line_no", "variant", F.explode("groups").alias("group")
    )
    sizes = members.groupBy("group").count().where(F.col("count") >= min_lines)
    largest = F.max(F.struct("count", "group"))["group"].alias("group")
    return (
        lookup_join(members, sizes, ["group"], "inner")
        .groupBy("doc_id", "line_no", "variant")
        .agg(largest)
    )


def _build_templates(
    texts: DataFrame, lines: DataFrame, config: TemplateTreeConfig
) -> DataFrame:
    """Build the ``template`` and its ``digest`` for each ``group`` and ``variant``."""
    variants = materialize(_aggregate_variants(texts, lines, config)).withColumn(
        "tokens", F.split("wording", " ")
    )
    with_patterns = lookup_join(
        variants, _build_majority_patterns(variants), ["group"], "inner"
    )
    matches = F.zip_with(
        "tokens",
        "pattern",
        lambda token, pattern_token: F.when(token == pattern_token, token),
    )
    generalized = F.transform(matches, lambda token: F.coalesce(token, F.lit(WILDCARD)))
    scaled_min_shared = F.least(
        F.lit(config.min_shared),
        _count_fixed_tokens(F.col("tokens")) * config.similarity,
    )
    required_fixed = F.greatest(scaled_min_shared, F.lit(config.min_fixed))
    is_similar = (
        F.size(F.array_compact(matches)) / F.size("tokens") >= config.similarity
    ) & (_count_fixed_tokens(generalized) >= required_fixed)
    template = F.array_join(
        F.when(is_similar, generalized).otherwise(F.col("tokens")), " "
    ).alias("template")
    return with_patterns.select("group", "variant", template).withColumn(
        "digest", F.unhex(F.md5("template"))
    )


def _aggregate_variants(
    texts: DataFrame, lines: DataFrame, config: TemplateTreeConfig
) -> DataFrame:
    """Return each variant's line count (``n_lines``) and its ``wording``, read from one representative line."""
    examples = lines.groupBy("group", "variant").agg(
        F.count("*").alias("n_lines"),
        F.min(F.struct("doc_id", "line_no")).alias("example"),
    )
    line_refs = F.collect_list(
        F.struct("example.line_no", "group", "variant", "n_lines")
    ).alias("wanted")
    example_docs = join_annotations(
        texts,
        examples.groupBy(F.col("example.doc_id").alias("doc_id")).agg(line_refs),
        how="inner",
    )
    exploded = example_docs.select(
        F.split("text", "\n").alias("lines"), "wanted"
    ).select("lines", F.inline("wanted"))
    tokenized = _tokenize_lines(
        exploded.select(
            "group", "variant", "n_lines", F.get("lines", "line_no").alias("line")
        ),
        config,
    )
    return tokenized.select(
        "group", "variant", "n_lines", F.array_join("tokens", " ").alias("wording")
    )


def _build_majority_patterns(variants: DataFrame) -> DataFrame:
    """Build each group's pattern from the strict majority token at each position, or the wildcard if there is none."""
    tokens = variants.select(
        "group", "n_lines", F.posexplode("tokens").alias("position", "token")
    )
    votes = tokens.groupBy("group", "position", "token").agg(
        F.sum("n_lines").alias("votes")
    )
    majority_token = F.when(
        2 * F.max("votes") > F.sum("votes"), F.max_by("token", "votes")
    ).otherwise(WILDCARD)
    positions = votes.groupBy("group", "position").agg(majority_token.alias("token"))
    sorted_tokens = F.sort_array(F.collect_list(F.struct("position", "token")))
    return positions.groupBy("group").agg(sorted_tokens["token"].alias("pattern"))


def _tokenize_lines(lines: DataFrame, config: TemplateTreeConfig) -> DataFrame:
    """Drop rows with a blank ``line`` and add ``tokens``, which are masked unless the line is ``verbatim``."""
    line, masked = F.col("line"), F.col("masked")
    # Emit the tokens from a generator so Spark does not recompute them for the filter.
    non_blank = lines.withColumn(
        "masked", F.explode(F.array(_masked_tokens(line)))
    ).where(F.size(masked) > 0)
    is_verbatim = (F.size(masked) < config.min_tokens) | (
        _count_fixed_tokens(masked) < config.min_fixed
    )
    tokens = F.when(F.col("verbatim"), split_words(line)).otherwise(masked)
    return non_blank.withColumn("verbatim", is_verbatim).withColumn("tokens", tokens)


def _masked_tokens(line: Column) -> Column:
    masked = F.regexp_replace(line, rf"(?<!\S)\S*?{_VARIABLE_CHARACTER}\S*", WILDCARD)
    return split_words(F.when(line.rlike(_VARIABLE_CHARACTER), masked).otherwise(line))


def _count_fixed_tokens(tokens: Column) -> Column:
    return F.size(F.array_remove(tokens, WILDCARD))
