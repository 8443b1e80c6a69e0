"""CLI commands for corpus processing, one function per command.

Commands that filter or edit documents preserve the input columns, so they can be chained in any order.
"""

from collections.abc import Sequence
from pathlib import Path
from typing import Annotated

from pyspark.sql import SparkSession

from filmstrata.llm import classifier, token_counts, warc
from filmstrata.llm.decontamination import decontaminate
from filmstrata.llm.encoding import TokenizerFile
from filmstrata.llm.jaccard import drop_near_duplicates
from filmstrata.llm.line_templates import strip_boilerplate
from filmstrata.llm.mixing import mix_sources, named_weights
from filmstrata.llm.pii import redact_documents
from filmstrata.llm.quality_rules import filter_by_quality_rules
from filmstrata.llm.token_files import write_token_files
from filmstrata.session import materialize


def _parse_source_weight(argument: str) -> tuple[str | None, float]:
    source, weight = argument.rsplit("=", 1)
    return source or None, float(weight)


def _tokenizer(path: str) -> TokenizerFile:
    return TokenizerFile.load(Path(path).name, str(Path(path).parent))


# CLI argument types, annotated with their argparse options.
ArchivesDir = Annotated[str, {"help": "a folder with *.warc.gz files in or below it"}]
BenchmarkPath = Annotated[str, {"help": "a Parquet table of item_id and text"}]
BlocksFlag = Annotated[
    bool,
    {
        "action": "store_true",
        "help": "write blocks of words, numbered in their mixed order",
    },
]
Count = Annotated[int, {"type": int, "help": "default: %(default)s"}]
DocumentsPath = Annotated[
    str, {"help": "a Parquet table of doc_id, text, lang and source"}
]
EosTokenId = Annotated[
    int, {"type": int, "help": "the token id that ends each document"}
]
KeepFirstFlag = Annotated[
    bool,
    {
        "action": "store_true",
        "help": "leave each template in the first document that has it",
    },
]
LabelsPath = Annotated[str, {"help": "a Parquet table of doc_id and quality, 0 or 1"}]
LenientFlag = Annotated[
    bool,
    {
        "action": "store_true",
        "help": "list damaged records with their fault and read on",
    },
]
ContextLimits = Annotated[
    Sequence[int],
    {"type": int, "nargs": "+", "help": "context limits (default: %(default)s)"},
]
OutputDir = Annotated[str, {"help": "a folder that does not exist yet"}]
PagesPath = Annotated[str, {"help": "a Parquet table of page_id, url and html"}]
Proportion = Annotated[float, {"type": float, "help": "default: %(default)s"}]
Tokenizer = Annotated[
    TokenizerFile, {"type": _tokenizer, "help": "the path of a tokenizer's JSON file"}
]
SourceWeights = Annotated[
    list,
    {
        "type": _parse_source_weight,
        "nargs": "+",
        "help": "such as books=3 web=1, and =1 for no source",
    },
]


def filter_quality(spark: SparkSession, docs: DocumentsPath, output: OutputDir) -> None:
    """Keep the documents that pass all quality rules."""
    filter_by_quality_rules(spark.read.parquet(docs)).write.parquet(output)


def score_quality(
    spark: SparkSession, docs: DocumentsPath, labels: LabelsPath, output: OutputDir
) -> None:
    """Train a classifier on the labelled documents and write quality scores for every document."""
    classifier.score_quality(
        spark.read.parquet(docs), spark.read.parquet(labels)
    ).write.parquet(output)


def drop_near_copies(
    spark: SparkSession,
    docs: DocumentsPath,
    output: OutputDir,
    width: Count = 5,
    threshold: Proportion = 0.8,
) -> None:
    """Keep one document per group of near-duplicates, based on word shingle similarity."""
    drop_near_duplicates(
        spark.read.parquet(docs), width=width, threshold=threshold
    ).write.parquet(output)


def drop_boilerplate(
    spark: SparkSession,
    docs: DocumentsPath,
    output: OutputDir,
    min_docs: Count = 3,
    keep_first: KeepFirstFlag = False,
) -> None:
    """Remove boilerplate lines whose template recurs across documents."""
    strip_boilerplate(spark.read.parquet(docs), min_docs, keep_first).write.parquet(
        output
    )


def drop_contaminated(
    spark: SparkSession,
    docs: DocumentsPath,
    benchmark: BenchmarkPath,
    output: OutputDir,
    share: Proportion = 0.05,
) -> None:
    """Drop documents in which at least the given fraction of words overlaps with benchmark items."""
    clean_docs = decontaminate(
        spark.read.parquet(docs),
        spark.read.parquet(benchmark),
        contaminated_share=share,
    )
    clean_docs.write.parquet(output)


def redact(
    spark: SparkSession,
    docs: DocumentsPath,
    output: OutputDir,
    min_score: Proportion = 0.5,
) -> None:
    """Replace PII in the document text with its entity type."""
    redact_documents(spark.read.parquet(docs), min_score=min_score).write.parquet(
        output
    )


def mix(
    spark: SparkSession,
    docs: DocumentsPath,
    output: OutputDir,
    weights: SourceWeights,
    budget: Proportion = 1.0,
    max_epochs: Count = 2,
    blocks: BlocksFlag = False,
) -> None:
    """Sample the named sources by weight, up to a budget given as a multiple of the corpus size."""
    mixture = mix_sources(
        spark.read.parquet(docs), named_weights(dict(weights)), budget, max_epochs
    )
    (
        mixture.blocks().withColumnRenamed("slot", "doc_id")
        if blocks
        else mixture.whole_documents()
    ).write.parquet(output)


def count_tokens(
    spark: SparkSession,
    docs: DocumentsPath,
    tokenizer: Tokenizer,
    limits: ContextLimits = (2048, 8192, 32768),
) -> None:
    """Show corpus token totals, document length quantiles, and truncation totals for each context limit."""
    lengths = token_counts.count_document_tokens(spark.read.parquet(docs), tokenizer)
    histogram = materialize(token_counts.build_length_histogram(lengths))
    token_counts.compute_corpus_totals(histogram).show()
    token_counts.compute_length_quantiles(histogram, [0.1, 0.5, 0.9, 0.99, 1]).show()
    token_counts.compute_truncation_totals(histogram, limits).show(len(limits))


def write_tokens(
    spark: SparkSession,
    docs: DocumentsPath,
    tokenizer: Tokenizer,
    end_id: EosTokenId,
    output: OutputDir,
    sequence_length: Count = 2048,
) -> None:
    """Write the documents, ordered by id, as Arrow streams of fixed-length token sequences."""
    write_token_files(
        spark.read.parquet(docs), output, tokenizer, end_id, sequence_length
    )


def archive_pages(spark: SparkSession, pages: PagesPath, output: OutputDir) -> None:
    """Write web pages as WARC archives, storing duplicate pages only once."""
    print(
        f"wrote {warc.write_archives(spark.read.parquet(pages), output)} records to {output}"
    )


def restore_pages(
    spark: SparkSession, archives: ArchivesDir, output: OutputDir
) -> None:
    """Turn the archives that archive-pages wrote back into a table of pages."""
    warc.resolve_revisits(
        warc.extract_archived_pages(warc.read_archives(spark, archives))
    ).write.parquet(output)


def read_records(
    spark: SparkSession,
    archives: ArchivesDir,
    output: OutputDir,
    lenient: LenientFlag = False,
) -> None:
    """Validate the records in arbitrary WARC archives and write them as a table."""
    warc.read_archives(spark, archives, strict=not lenient).write.parquet(output)
