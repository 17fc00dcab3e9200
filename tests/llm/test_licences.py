"""Tests for licence matching on real licence texts, and for the pruned search against brute force."""

import itertools
import random
import re
import textwrap

from sellerlake.llm.licence_templates import TEMPLATES, Template
from sellerlake.llm.licences import find_licences, licence_scan
from tests.llm.samples import LONG_TEXT, EDGE_CASE_ROWS, make_documents, generate_text
from tests.support.compare import assert_rows, query_landing, collect_sorted_rows


def select_best_match(matches_df):
    return matches_df.selectExpr(
        "doc_id", "get(matches, 0).licence", "get(matches, 0).dice"
    )


def get_longest_template_text(licence):
    return max(
        (template.text for template in TEMPLATES if template.licence == licence),
        key=len,
    )


def test_detects_licences_regardless_of_formatting(spark):
    header = textwrap.indent(
        textwrap.fill(get_longest_template_text("GPL-2.0"), 60), " * "
    )
    reworded = get_longest_template_text("BSD-3-Clause").replace("HOLDER", "OWNER")
    cases = {
        "Copyright (c) 2020 A. Person\n\n"
        + textwrap.fill(get_longest_template_text("MIT")): "MIT",
        f"Copyright 1999 Nobody\nAll rights reserved.\n\n{reworded}": "BSD-3-Clause",
        get_longest_template_text("BSD-2-Clause").upper(): "BSD-2-Clause",
        f"/* {generate_text(1, 50)}\n *\n{header}\n */\n{generate_text(2, 200)}": "GPL-2.0",
        f"{generate_text(3, 40)}. This code is released under the MIT licence! More {generate_text(4, 40)}": "MIT",
        f"{LONG_TEXT}\nLicensed under CC BY-NC 4.0": "CC-BY-NC-4.0",
        "© 2024 Example Shop. All rights reserved.": "LicenseRef-All-Rights-Reserved",
        f"  GNU LESSER GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007\n\n{generate_text(5, 900)}": "LGPL-3.0",
        "// SPDX-License-Identifier: ISC\nint main();": "ISC",
        "This work is licensed under the Zlib License.": None,
        "My driving license was issued under the old rules at MIT.": None,
    }
    best_matches = collect_sorted_rows(
        select_best_match(find_licences(make_documents(spark, enumerate(cases))))
    )
    assert [licence for _, licence, _ in best_matches] == list(cases.values())


def test_distinguishes_related_licences(spark):
    related_licences = [
        "GPL-1.0",
        "GPL-2.0",
        "LGPL-2.0",
        "LGPL-2.1",
        "GFDL-1.2",
        "GFDL-1.3",
        "MPL-1.1",
        "MPL-2.0",
    ]
    cases = {
        get_longest_template_text(licence): licence for licence in related_licences
    } | {
        get_longest_template_text("BSD-3-Clause").replace(
            " THIS SOFTWARE IS", "\n\nTHIS SOFTWARE IS"
        ): "BSD-3-Clause",
        # A fictitious GPL version, which should not match any licence.
        get_longest_template_text("GPL-2.0").replace("version 2", "version 7"): "",
    }
    matches_df = find_licences(make_documents(spark, enumerate(cases)))
    licences_df = matches_df.selectExpr(
        "doc_id", "array_join(array_distinct(matches.licence), ',')"
    )
    assert_rows(licences_df, enumerate(cases.values()))


def test_detects_multi_paragraph_licence_in_long_text(spark):
    def format_header(licence, prefix, separator):
        clauses = re.split(
            r" (?=[123]\. |THIS SOFTWARE IS|THE SOFTWARE IS|The above)",
            get_longest_template_text(licence),
        )
        return textwrap.indent(
            separator.join(map(textwrap.fill, clauses)), prefix, lambda line: True
        )

    cases = {
        f"{generate_text(1, 400)}\n{format_header(licence, prefix, separator)}\n{generate_text(2, 1500)}": licence
        for licence in ("BSD-2-Clause", "BSD-3-Clause", "MIT")
        for prefix in ("", "# ", " * ")
        for separator in ("\n\n", "\n")
    }
    cases[
        f"{generate_text(3, 400)}. {get_longest_template_text('BSD-3-Clause')} More {generate_text(4, 400)}"
    ] = "BSD-3-Clause"
    matches_df = find_licences(make_documents(spark, enumerate(cases)))
    licences_df = matches_df.selectExpr(
        "doc_id",
        "array_join(array_distinct(matches.licence), ',')",
        "get(matches, 0).dice",
    )
    assert_rows(
        licences_df,
        [(doc_id, licence, 1.0) for doc_id, licence in enumerate(cases.values())],
    )


def test_multiline_match_outranks_notices_without_suppressing_nearby_matches(spark):
    bsd2_text, bsd3_text = (
        textwrap.fill(get_longest_template_text(licence))
        for licence in ("BSD-2-Clause", "BSD-3-Clause")
    )
    text = (
        "All rights reserved.\n" * 500
        + f"{bsd2_text}\n{generate_text(1, 400)}\n{bsd3_text}\nReleased under the MIT License."
    )
    [row] = (
        find_licences(make_documents(spark, [(1, text)]))
        .selectExpr("array_distinct(matches.licence)")
        .collect()
    )
    assert row[0] == [
        "BSD-3-Clause",
        "BSD-2-Clause",
        "MIT",
        "LicenseRef-All-Rights-Reserved",
    ]


def test_pruned_search_matches_brute_force(spark):
    rng = random.Random(1)

    def random_text():
        return " ".join(rng.choices(["a", "bb", "ccc", "dddd"], k=rng.randrange(14)))

    templates = [Template(f"t{n:02}", "any", random_text()) for n in range(12)]
    rows = []
    expected = []
    for doc_id in range(1500):
        rows.append((doc_id, random_text()))
        doc_bigrams = set(itertools.pairwise(rows[-1][1].split()))
        template_bigrams = [
            (set(itertools.pairwise(template.text.split())), template.licence)
            for template in templates
        ]
        neg_score, _, name = min(
            (
                -2 * len(doc_bigrams & bigrams) / (len(doc_bigrams) + len(bigrams)),
                -len(bigrams),
                name,
            )
            for bigrams, name in template_bigrams
            if bigrams
        )
        expected.append(
            (doc_id, name, -neg_score) if -neg_score >= 0.75 else (doc_id, None, None)
        )
    assert sum(row[1] is not None for row in expected) > 50
    assert_rows(
        select_best_match(find_licences(make_documents(spark, rows), templates)),
        expected,
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    assert_rows(
        select_best_match(find_licences(make_documents(spark, EDGE_CASE_ROWS))),
        [(doc_id, None, None) for doc_id, _ in EDGE_CASE_ROWS],
    )
    assert find_licences(make_documents(spark, [])).isEmpty()


def test_query_detects_all_licence_notices(spark, data_dir):
    landing_dir = data_dir / "sf0.01"
    expected = query_landing(
        landing_dir,
        "SELECT doc_id, regexp_matches(text, '(?i)license|rights reserved') FROM documents",
    )
    assert_rows(
        licence_scan(spark, str(landing_dir)).selectExpr(
            "doc_id", "licence IS NOT NULL"
        ),
        expected.fetchall(),
    )
