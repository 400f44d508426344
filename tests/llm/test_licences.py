"""Tests for licence detection. All copyright holders are fictional."""

import textwrap

from leadmill.llm.known_licences import (
    APACHE_NOTICE,
    BSD_3_CLAUSE,
    MIT,
    RIGHTS_RESERVED,
)
from leadmill.llm.licences import (
    canonical_digest,
    build_licence_catalogue,
    read_catalogue,
    scan_licences,
)
from leadmill.llm.queries import document_licences
from tests.llm.corpus import generate_text, documents, read
from tests.support import to_multiset, create_df, collect_as_dict, get_physical_plan

CATALOGUE_SCHEMA = "licence string, text string"


def test_digest_changes_only_on_substantive_differences(spark):
    equivalent_texts = [
        "The copyright holder grants a sub-license & more, at https://a.example/",
        "Copyright (c) 2019 Ann Other\r\nTHE COPYRIGHT\nOWNER grants a sublicence and more at "
        "http://a.example",
        " * © 2001 Example Ltd\n * 1. The copyright holder\n * grants a “sublicense” and more\n"
        " * — at https://a.example",
    ]
    different_texts = [equivalent_texts[0].replace("grants a", "grants no"), "v2", "v3"]
    texts_df = create_df(
        spark,
        "text string",
        [(text,) for text in [*equivalent_texts, *different_texts, None, "?"]],
    )
    digests = collect_as_dict(
        texts_df.withColumn("digest", canonical_digest("text")), "text", "digest"
    )
    assert (
        len({digests[text] for text in equivalent_texts}) == 1
        and digests[None] == digests["?"]
    )
    assert len(set(digests.values())) == len(different_texts) + 2


def test_digest_ignores_line_wrapping_but_not_section_references(spark):
    terms = "1. You may: a) copy it; b) sell it, under (i) this and section 7. 2. That is all."
    equivalent_texts = [textwrap.fill(terms, width) for width in range(10, len(terms))]
    equivalent_texts += [
        textwrap.indent(text, " * ").replace("\n", "\r\n") for text in equivalent_texts
    ]
    different_text = terms.replace("section 7.", "section\n8.")
    texts_df = create_df(
        spark, "text string", [(text,) for text in {*equivalent_texts, different_text}]
    )
    digests = collect_as_dict(
        texts_df.withColumn("digest", canonical_digest("text")), "text", "digest"
    )
    assert (
        {digests[text] for text in equivalent_texts}
        == {digests[equivalent_texts[0]]}
        != {digests[different_text]}
    )


def test_matches_full_texts_paragraphs_and_lines(spark):
    commented = textwrap.indent(APACHE_NOTICE, "# ", lambda line: True)
    cases = [
        (f"MIT License\n\nCopyright (c) 2020 Ann Other\n\n{MIT}", ["MIT"], True),
        (
            textwrap.fill(MIT.upper().replace("SUBLICENSE", "SUB-LICENCE"), 31),
            ["MIT"],
            True,
        ),
        (BSD_3_CLAUSE.replace("1.", "*").replace("2.", "(b)"), ["BSD-3-Clause"], True),
        (
            f"Copyright 2020 Ann\nAll rights reserved.\n\n{BSD_3_CLAUSE}",
            ["BSD-3-Clause"],
            True,
        ),
        (
            f"# Copyright 2020 Ann Other\n#\n{commented}\n\nimport os\n",
            ["Apache-2.0"],
            False,
        ),
        (MIT.replace("granted", "refused"), [], False),
        (MIT + " Except on Sundays.", [], False),
        ("It was never released under the MIT License.", [], False),
        (f"{generate_text(1, 200_000)}\nLicenced under the GPL v2", ["GPL-2.0"], False),
        (
            "Licensed under MIT\n© Ann Other. All rights reserved",
            [RIGHTS_RESERVED, "MIT"],
            False,
        ),
        ("// SPDX-License-Identifier: ISC\nint main();", ["ISC"], False),
        *((text, [], False) for text in (None, "", "\n\n", "Copyright 2020 Ann Other")),
    ]
    rows = [(doc_id, text) for doc_id, (text, *_) in enumerate(cases)]
    docs_df = documents(spark, [*rows, rows[0], (None, MIT)])
    scanned_df = scan_licences(docs_df, build_licence_catalogue(spark))
    expected = [
        (doc_id, str(licences), is_full_match)
        for doc_id, (_, licences, is_full_match) in enumerate(cases)
    ]
    assert to_multiset(
        (row[0], str(row[1]), row[2]) for row in scanned_df.collect()
    ) == to_multiset([*expected, expected[0], (None, "['MIT']", True)])
    assert "BroadcastHashJoin" in get_physical_plan(scanned_df)


def test_custom_catalogue_allows_duplicate_texts_and_missing_values(spark):
    entries = [("A", "Do as you like"), ("B", "do as you like.")]
    entries += [(None, "x"), ("C", None), ("D", "")]
    docs_df = documents(spark, [(1, "Do as you like!"), (2, "x"), (3, "")])
    scanned_df = scan_licences(docs_df, create_df(spark, CATALOGUE_SCHEMA, entries))
    assert collect_as_dict(scanned_df, "doc_id", "licences") == {
        1: ["A", "B"],
        2: [],
        3: [],
    }
    assert (
        scan_licences(docs_df, create_df(spark, CATALOGUE_SCHEMA, []))
        .filter("size(matches) = 0")
        .count()
        == 3
    )
    assert (
        scan_licences(
            documents(spark, []), create_df(spark, CATALOGUE_SCHEMA, entries)
        ).collect()
        == []
    )


def test_extends_catalogue_with_long_licences_from_directory(spark, tmp_path):
    assert read_catalogue(spark, str(tmp_path)).collect() == []
    # Synthetic licence text.
    clauses = [generate_text(seed, 300) for seed in range(20)]
    (tmp_path / "Long Terms-1.0+.txt").write_text("\n\n".join(clauses))
    (tmp_path / "Empty.txt").touch()
    catalogue_df = build_licence_catalogue(spark).union(
        read_catalogue(spark, str(tmp_path))
    )
    rewrapped = "Copyright 2020 Ann Other\n" + textwrap.fill(" ".join(clauses).upper())
    docs_df = documents(
        spark, [(1, rewrapped), (2, " ".join(clauses[1:])), (3, MIT), (4, "")]
    )
    actual = collect_as_dict(scan_licences(docs_df, catalogue_df), "doc_id", "licences")
    assert actual == {1: ["Long Terms-1.0+"], 2: [], 3: ["MIT"], 4: []}


def test_built_in_catalogue_maps_each_digest_to_one_licence(spark):
    digests_df = build_licence_catalogue(spark).select(
        canonical_digest("text").alias("digest"), "licence"
    )
    assert len(collect_as_dict(digests_df.distinct(), "digest", "licence")) > 1000


def test_detects_licence_notices_in_corpus(spark, small_dir):
    licence_by_notice = {
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "All rights reserved.": RIGHTS_RESERVED,
        "Released under the MIT License.": "MIT",
    }
    expected = {
        row.doc_id: "".join(
            licence_by_notice.get(line, "") for line in set(row.text.split("\n"))
        )
        for row in read(small_dir, "documents").itertuples()
    }
    assert (
        collect_as_dict(document_licences(spark, small_dir), "doc_id", "licences")
        == expected
    )
