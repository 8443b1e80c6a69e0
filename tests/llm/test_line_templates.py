import re

from pyspark.sql import functions as F

from filmstrata.llm.line_templates import (
    drop_recurring_lines,
    find_recurring_lines,
    strip_boilerplate,
)
from tests.compare import assert_same_rows, physical_plan, rows_of
from tests.llm.samples import EDGE_CASE_TEXTS, documents, prose, with_clashing_columns

# Synthetic test data.
NAMES = ["Ada", "Ben", "Cyd", "Dov", "Eli", "Fay"]
TOWNS = ["Arles", "Bonn", "Cork", "Delft", "Eger", "Faro"]


def test_variable_fields_become_wildcards_and_prose_is_preserved(spark, either_join):
    def make_page(doc_id, name, town):
        return [
            f"Page {doc_id} of 6{doc_id}",
            prose(doc_id, 11),
            f"Posted by {name} who lives in {town} and likes this site",
            f"Posted by {prose(100 + doc_id, 9)}",
            "",
            "Yes indeed",
            f"{doc_id} 2 3 total",
            "All  rights reserved.\r" if doc_id % 2 else "All rights reserved.",
        ]

    pages = [make_page(*fields) for fields in zip(range(6), NAMES, TOWNS)]
    docs = with_clashing_columns(
        documents(spark, ["\n".join(lines) for lines in pages])
    )

    assert rows_of(
        find_recurring_lines(docs)
        .select("line_no", "template", "n_docs", "first_doc")
        .distinct()
    ) == [
        (0, "Page <*> of <*>", 6, 0),
        (2, "Posted by <*> who lives in <*> and likes this site", 6, 0),
        (5, "Yes indeed", 6, 0),
        (7, "All rights reserved.", 6, 0),
    ]
    assert rows_of(drop_recurring_lines(docs)) == [
        (doc_id, "\n".join([lines[1], *lines[3:5], lines[6]]), 8, 4)
        for doc_id, lines in enumerate(pages)
    ]


def test_short_and_mostly_variable_lines_require_exact_match(spark, either_join):
    # Synthetic test data.
    footers = [
        "Read more",
        "Advertisement",
        "Copyright 2024",
        "https://a.example/b",
        "版权所有",
        "Tel 555 0100",
    ]
    unique_texts = [
        f"Read {NAMES[n]}\nCopyright 199{n}\nhttps://a.example/{n}\nTel 555 019{n}\n\n \t"
        for n in range(3)
    ]
    bodies = [
        f"{unique_texts[0]}\nOnly twice\nOnly twice",
        f"{unique_texts[1]}\nOnly twice",
        unique_texts[2],
    ]
    doc_footers = [footers, footers, [" Read  more\r", *footers[1:]]]
    docs = documents(
        spark,
        [
            "\n".join([body, *footer_lines])
            for body, footer_lines in zip(bodies, doc_footers)
        ],
    )

    templates = find_recurring_lines(docs).select("template", "n_docs").distinct()

    assert dict(templates.collect()) == dict.fromkeys(footers, 3)
    assert rows_of(
        drop_recurring_lines(docs).select("doc_id", "text", "n_dropped")
    ) == [(doc_id, body, len(footers)) for doc_id, body in enumerate(bodies)]


def test_distinguishes_templates_in_same_leaf(spark):
    common = [
        f"Please note that {name} {town} has left the building"
        for name in NAMES
        for town in TOWNS
    ]
    rare = [f"Please note how rarely we hear from dear {name}" for name in NAMES[:3]]
    duplicates = ["Please note that nothing else here looks the same"] * 3

    recurring_lines = find_recurring_lines(documents(spark, common + rare + duplicates))

    assert rows_of(recurring_lines.select("template", "n_docs").distinct()) == [
        ("Please note how rarely we hear from dear <*>", 3),
        ("Please note that <*> <*> has left the building", 36),
        (duplicates[0], 3),
    ]


def test_short_templates_allow_word_wildcards(spark):
    # Synthetic test data.
    formats = [
        "Posted by {}",
        "Photo by {} Studio",
        "Many thanks to {}",
        "Edited by {} on 1/2/2024",
    ]
    non_matching = [
        f"Posted by {name} {town}\nDear {name}\nCall 555 {name}"
        for name, town in zip(NAMES, TOWNS)
    ]
    texts = [fmt.format(name) for fmt in formats for name in NAMES]

    recurring_lines = find_recurring_lines(documents(spark, texts + non_matching))

    assert rows_of(recurring_lines.select("template", "n_docs").distinct()) == [
        ("Edited by <*> on <*>", 6),
        ("Many thanks to <*>", 6),
        ("Photo by <*> Studio", 6),
        ("Posted by <*>", 6),
    ]


def test_detects_rare_short_template_sharing_leaf_with_frequent_templates(spark):
    # Synthetic test data.
    common = [f"Posted by {name} in News\nPosted by {name} today" for name in NAMES]
    rare = [
        f"Posted by readers from {town}\nPosted by editor {town}" for town in TOWNS[:3]
    ]

    recurring_lines = find_recurring_lines(documents(spark, common + rare))

    assert rows_of(recurring_lines.select("template", "n_docs").distinct()) == [
        ("Posted by <*> in News", 6),
        ("Posted by <*> today", 6),
        ("Posted by editor <*>", 3),
        ("Posted by readers from <*>", 3),
    ]


def test_threshold_uses_document_frequency_not_line_count(spark):
    rare_line = prose(1, 6)
    common_line = prose(2, 20_000)
    texts = [
        "\n".join([rare_line] * 5 + [common_line]),
        f"{rare_line}\n{common_line}\n{common_line}",
        common_line,
    ]

    assert rows_of(drop_recurring_lines(documents(spark, texts))) == [
        (0, "\n".join([rare_line] * 5), 6, 1),
        (1, rare_line, 3, 2),
        (2, "", 1, 1),
    ]


def test_keep_first_preserves_recurring_line_in_first_document(spark):
    cleaned_df = drop_recurring_lines(
        documents(spark, ["a b c", "a b c\nd"]), min_docs=2, keep_first=True
    )

    assert rows_of(cleaned_df.select("doc_id", "text")) == [(0, "a b c"), (1, "d")]


def test_edge_case_texts_are_unchanged_and_plan_has_no_python_udfs(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(99, "one row given thrice")] * 3,
        (None, "no id at all"),
    ]

    cleaned_df = drop_recurring_lines(documents(spark, rows))

    assert rows_of(cleaned_df) == [
        (doc_id, text, 0 if text is None else text.count("\n") + 1, 0)
        for doc_id, text in rows[: len(EDGE_CASE_TEXTS) + 1]
    ]
    assert not re.search("Python|Pandas|InArrow", physical_plan(cleaned_df))
    assert drop_recurring_lines(documents(spark, [])).isEmpty()


def test_strip_boilerplate_modifies_only_text_column(spark, either_join):
    pages = [f"{prose(doc_id, 9)}\nPage {doc_id} of 9" for doc_id in range(3)]
    rows = list(enumerate([*pages, *EDGE_CASE_TEXTS]))
    docs, unique_docs = (
        with_clashing_columns(documents(spark, data))
        for data in ([*rows, rows[0], (None, "a")], rows)
    )

    assert_same_rows(
        strip_boilerplate(docs),
        unique_docs.withColumn("text", F.substring_index("text", "\nPage", 1)),
    )
