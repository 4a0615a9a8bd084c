"""Tests for license detection and inheritance, using fictional repositories and owners."""

import math
import random
import textwrap
from collections import Counter

import pytest

from quayside.llm.license_templates import TEMPLATES
from quayside.llm.licenses import UNRECOGNISED, LicenseScanner
from quayside.llm.tfidf import cosine_similarities
from tests.llm.texts import has_native_plan, prose
from tests.support import to_multiset, configured, create_df

MIT = "Released under the MIT License."
GPL = "This work is licensed under the GNU General Public License, version 3."


def scan_licenses(spark, files):
    return LicenseScanner().scan(
        create_df(spark, "repo string, path string, text string", files)
    )


def test_cosine_similarities_match_dense_reference(spark):
    rng = random.Random(0)
    templates = [rng.choices("abcdef", k=rng.randint(1, 9)) for _ in range(6)]
    passages = [rng.choices("defghi", k=rng.randint(0, 9)) for _ in range(30)]

    def count_terms(tokens):
        return Counter([*tokens, *zip(tokens, tokens[1:])])

    def vectorize(tokens):
        idf = {
            t: 7 / (1 + sum(t in count_terms(doc) for doc in templates))
            for t in count_terms(tokens)
        }
        weights = {
            t: (1 + math.log(n)) * (1 + math.log(idf[t]))
            for t, n in count_terms(tokens).items()
        }
        return Counter(
            {t: weight / math.hypot(*weights.values()) for t, weight in weights.items()}
        )

    dense = {
        (p, t): sum(
            weight * vectorize(template)[term]
            for term, weight in vectorize(passage).items()
        )
        for p, passage in enumerate(passages)
        for t, template in enumerate(templates)
    }
    sparse_df = cosine_similarities(
        create_df(
            spark, "passage_id int, text string", enumerate(map(", ".join, passages))
        ),
        create_df(
            spark, "template_id int, text string", enumerate(map(" ".join, templates))
        ),
    )
    actual = {(p, t): similarity for p, t, similarity in sparse_df.collect()}
    assert actual == pytest.approx(
        {pair: value for pair, value in dense.items() if value}, abs=1e-8
    )
    assert has_native_plan(sparse_df)


def test_detects_every_template_rewrapped_as_comment(spark):
    def make_source_file(template):
        comment = textwrap.indent(textwrap.fill(" ".join(template.split()), 90), " * ")
        return f"/* Copyright 2031 Pond Works. All rights reserved.\n *\n{comment}\n */\nint x;"

    files = [
        (name, "a.c", make_source_file(text))
        for name, texts in TEMPLATES.items()
        for text in texts
    ]
    assert to_multiset(
        scan_licenses(spark, files).select("repo", "license")
    ) == to_multiset((f[0], f[0]) for f in files)


def test_detects_notice_at_end_of_long_text_and_ignores_unrelated_mentions(spark):
    long_text = prose(random.Random(1), 100_000)
    texts = {
        "end": f"{long_text}\n{GPL}",
        "talk": "She lost her fishing license twice.",
        "none": long_text,
    }
    result_df = scan_licenses(
        spark, [("r", path, text) for path, text in texts.items()]
    )
    expected = {"end": "GPL-3.0", "talk": None, "none": None}
    assert dict(result_df.select("path", "license").collect()) == expected


def test_detects_every_template_embedded_in_longer_line(spark):
    filler = " ".join(f"word{i}" for i in range(300))
    files = [
        (name, "a.c", " ".join([filler, *text.rstrip(".").split(), filler]))
        for name, texts in TEMPLATES.items()
        for text in texts
    ]
    assert to_multiset(
        scan_licenses(spark, files).select("repo", "license")
    ) == to_multiset((f[0], f[0]) for f in files)


def test_inline_notice_overrides_inherited_license_but_not_standalone_header(spark):
    attribution = "Widget toolkit for ponds, lakes and rivers by Acme Inc."
    cases = {
        ("r", "LICENSE", GPL): "GPL-3.0",
        ("r", "short", f"Widget toolkit Acme Inc. {MIT}"): "MIT",
        (
            "r",
            "reworded",
            f"{attribution} Distributed under the MIT License. Have fun!",
        ): "MIT",
        (
            "r",
            "wrapped",
            f"# {attribution[:-1]}, released under the\n# MIT License by {attribution}",
        ): "MIT",
        ("r", "reserved", f"All rights reserved.\n{attribution} {MIT}"): "MIT",
        (
            "r",
            "bundles",
            f"Distributed under the ISC License.\n\nBundles {attribution} {MIT}",
        ): "ISC",
        (
            "r",
            "talk",
            f"{attribution} Its bar is licensed under the old harbour bylaws.",
        ): "GPL-3.0",
    }
    actual = dict(scan_licenses(spark, list(cases)).select("path", "license").collect())
    assert actual == {path: name for (_, path, _), name in cases.items()}


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_files_inherit_from_nearest_ancestor_license_file(spark, broadcast_limit):
    cases = {
        ("r", "LICENSE", MIT): ("MIT", "license_file", "LICENSE"),
        ("r", "a/b/c/deep.py", "x"): ("MIT", "inherited", "LICENSE"),
        ("r", "a/own.py", GPL): ("GPL-3.0", "header", "a/own.py"),
        ("r", "a/license.py", None): ("MIT", "inherited", "LICENSE"),
        ("r", "lib/COPYING.txt", GPL): ("GPL-3.0", "license_file", "lib/COPYING.txt"),
        ("r", "lib/LICENSE", GPL): ("GPL-3.0", "license_file", "lib/LICENSE"),
        ("r", "./lib//x/y.c", ""): ("GPL-3.0", "inherited", "lib/COPYING.txt"),
        ("r", "library/z.c", ""): ("MIT", "inherited", "LICENSE"),
        ("r", "odd/Licence.md", "Ask us."): (
            UNRECOGNISED,
            "license_file",
            "odd/Licence.md",
        ),
        ("r", "odd/z.c", ""): (UNRECOGNISED, "inherited", "odd/Licence.md"),
        ("r", None, ""): (None, None, None),
        ("r", "", ""): ("MIT", "inherited", "LICENSE"),
        ("other", "lib/z.c", ""): (None, None, None),
        (None, "LICENSE", None): (UNRECOGNISED, "license_file", "LICENSE"),
        (None, "z.c", ""): (UNRECOGNISED, "inherited", "LICENSE"),
    }
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        result_df = scan_licenses(spark, [*cases, *cases]).drop("similarity")
        assert to_multiset(result_df) == {
            (*file[:2], *expected): 2 for file, expected in cases.items()
        }
        assert has_native_plan(result_df)


def test_scan_handles_extra_columns_name_collisions_and_empty_input(spark):
    schema = "repo int, path string, text string, license int, directory int, `a.b` int, file int"
    files_df = create_df(spark, schema, [(1, "a", MIT, 2, 3, 4, 5)])
    assert LicenseScanner().scan(files_df).collect() == [
        (1, "a", 3, 4, 5, "MIT", 1.0, "header", "a")
    ]
    assert LicenseScanner().scan(files_df.limit(0)).collect() == []
