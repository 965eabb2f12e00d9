"""Test the license classifier on held-out notices. The held-out notices are synthetic."""

import re
import textwrap
from itertools import pairwise

import numpy as np
import pytest

from carbonmix.llm.license_scan import (
    LicenseClassifier,
    scan_licenses,
    train_classifier,
)
from carbonmix.llm.license_texts import TEMPLATES, build_training_paragraphs
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_prose,
    with_conflicting_columns,
)

HELD_OUT_NOTICES = {
    "The library comes under the MIT licence, see COPYING.": "mit",
    "LICENSED UNDER THE APACHE LICENSE, VERSION 2.0 (THE LICENSE); YOU MAY NOT USE THIS FILE": "apache",
    "You may share it under the GNU General Public License as published by the Free Software Foundation.": "gpl",
    "This module is covered by the GNU Lesser General Public License, version 3.": "lgpl",
    "The server is offered under the GNU Affero General Public License v3.": "agpl",
    "All code here is made available under a BSD 3-Clause License.": "bsd",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "mpl",
    "Photo by a neighbour, used under CC BY 4.0.": "cc-by",
    "Our articles carry the CC BY-SA 3.0 license.": "cc-by-sa",
    "These slides are shared under CC BY-NC 2.0.": "cc-by-nc",
    "© 2031 Example Widgets Ltd. All Rights Reserved.": "proprietary",
    "The author has released these data into the public domain under CC0.": "public-domain",
    "He lost his fishing license last summer.": "unknown",
    "A team from MIT won the general prize.": "unknown",
    "The table by the window is reserved.": "unknown",
    "Licensed under the Example Widgets License.": "unknown",
}

# Paragraphs from standard public license notices, some shortened, with a fictional copyright holder.
FULL_NOTICES = {
    "bsd": [
        "Copyright (c) Example Widgets. All rights reserved.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met:",
    ],
    "mit": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction.'
    ],
    "apache": [
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License."
    ],
    "gpl": [
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation; either version 2 of the License.",
        "If this is what you want to do, use the GNU Lesser General Public License instead of this License.",
    ],
    "lgpl": [
        "Most GNU software, including some libraries, is covered by the ordinary GNU General Public License.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation; either version 2.1 of the License.",
    ],
}


@pytest.fixture(scope="module")
def classifier(spark):
    return train_classifier(
        build_training_paragraphs(
            documents(spark, [generate_prose(seed, 30) for seed in range(50)])
        )
    )


def test_classifies_held_out_notices_and_rejects_hard_negatives(spark, classifier):
    texts = [
        f"{generate_prose(n, 40)}\n{notice}\n{generate_prose(-n, 40)}"
        for n, notice in enumerate(HELD_OUT_NOTICES)
    ]
    rows = collect_by_id(scan_licenses(documents(spark, texts), classifier))
    assert {
        notice: rows[n]["license"] for n, notice in enumerate(HELD_OUT_NOTICES)
    } == HELD_OUT_NOTICES


def test_scans_every_paragraph_of_long_document(spark, classifier):
    lines = [
        "All rights reserved.",
        *(generate_prose(seed, 12) for seed in range(5000)),
        "Licensed under the MIT License.",
    ]
    (row,) = collect_by_id(
        scan_licenses(documents(spark, ["\n".join(lines)]), classifier)
    ).values()
    assert [
        (finding["paragraph"], finding["family"], finding["overlap"])
        for finding in row["findings"]
    ] == [
        (0, "proprietary", 1.0),
        (5001, "mit", 1.0),
    ]
    assert (
        row["license"] == "mit"
        and row["probability"] == row["findings"][1]["probability"] < 1
    )


def test_classifies_full_notices_regardless_of_line_wrapping(spark, classifier):
    def format_as_comment(paragraphs, width):
        return "\n *\n".join(
            textwrap.indent(textwrap.fill(paragraph, width), " * ")
            for paragraph in paragraphs
        )

    cases = [
        (family, format_as_comment(paragraphs, width))
        for family, paragraphs in FULL_NOTICES.items()
        for width in (30, 72, 9999)
    ]
    actual = collect_sorted_rows(
        scan_licenses(documents(spark, [text for _, text in cases]), classifier),
        "doc_id",
        "license",
    )
    assert actual == list(enumerate(family for family, _ in cases))


def test_scores_and_overlaps_match_python_reference(spark, classifier):
    def extract_ngrams(text):
        stop_words = "a an and are as at be for from in is it of on or that the this to was with".split()
        words = re.findall(r"[^\W_]+", text.lower().replace("licence", "license"))
        words = [word for word in words if word not in stop_words]
        return {*words, *map(" ".join, pairwise(words))}

    rows = collect_by_id(
        scan_licenses(documents(spark, list(HELD_OUT_NOTICES)), classifier)
    )
    for n, ngrams in enumerate(map(extract_ngrams, HELD_OUT_NOTICES)):
        exp_logits = np.exp(
            sum(
                (classifier.weights.get(ngram, 0) for ngram in ngrams),
                np.array(classifier.intercepts),
            )
        )
        family, probability = (
            classifier.families[exp_logits.argmax()],
            exp_logits.max() / exp_logits.sum(),
        )
        overlaps = [
            len(ngrams & extract_ngrams(text)) / len(extract_ngrams(text))
            for text in TEMPLATES.get(family, ())
        ]
        expected = (
            [(family, pytest.approx(probability), max(overlaps))]
            if overlaps and probability >= 0.5
            else []
        )
        assert [
            (finding["family"], finding["probability"], finding["overlap"])
            for finding in rows[n]["findings"]
        ] == expected


def test_ties_between_families_are_broken_by_first_occurrence(spark):
    symmetric_classifier = LicenseClassifier(
        ["one", "two"], [0, 0], {"one": [2, 0], "two": [0, 2]}
    )
    docs = documents(spark, ["One.\nTwo.", "Two.\nOne.", "One.\nTwo.\nTwo."])
    scanned_df = scan_licenses(
        docs, symmetric_classifier, templates={"one": ["one"], "two": ["two"]}
    )
    assert collect_sorted_rows(scanned_df, "doc_id", "license") == [
        (0, "one"),
        (1, "two"),
        (2, "two"),
    ]


def test_license_is_unknown_when_no_template_confirms_prediction(spark, classifier):
    docs = documents(spark, ["Licensed under the MIT License."])
    (row,) = collect_by_id(
        scan_licenses(docs, classifier, templates={"mit": ["MIT No Attribution", ""]})
    ).values()
    assert (
        row["license"],
        [(f["family"], f["confirmed"]) for f in row["findings"]],
    ) == ("unknown", [("mit", False)])


def test_edge_case_and_duplicate_rows_have_unknown_license(spark, classifier):
    docs = with_conflicting_columns(
        documents(spark, [(None, text) for text in EDGE_CASE_TEXTS] * 2),
        "findings",
        "license",
    )
    assert collect_sorted_rows(scan_licenses(docs, classifier)) == [
        (None, "unknown", None, [])
    ] * 2 * len(EDGE_CASE_TEXTS)
