"""Public license names and notices, and the labelled training paragraphs generated from them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    explode,
    lit,
    pmod,
    sequence,
    split,
    xxhash64,
)

from carbonmix.functions.expressions import nested_literal
from carbonmix.llm.columns import sample_texts

UNKNOWN = "unknown"
PROPRIETARY = "proprietary"

# Common names for each license family.
NAMES = {
    "agpl": ["GNU Affero General Public License", "GNU AGPL", "AGPLv3", "AGPL-3.0"],
    "apache": [
        "Apache License",
        "Apache License, Version 2.0",
        "Apache Software License",
        "Apache-2.0",
    ],
    "bsd": [
        "BSD License",
        "BSD-style license",
        "BSD 2-Clause License",
        "BSD-3-Clause",
        "3-clause BSD",
    ],
    "cc-by": [
        "CC BY",
        "CC BY 3.0",
        "CC BY 4.0",
        "Creative Commons Attribution 4.0 International License",
    ],
    "cc-by-nc": [
        "CC BY-NC",
        "CC BY-NC 4.0",
        "CC BY-NC-ND",
        "CC BY-NC-SA",
        "Creative Commons Attribution-NonCommercial",
    ],
    "cc-by-nd": [
        "CC BY-ND",
        "CC BY-ND 4.0",
        "Creative Commons Attribution-NoDerivatives",
    ],
    "cc-by-sa": ["CC BY-SA", "CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike"],
    "gpl": [
        "GNU General Public License",
        "GNU General Public License, version 2",
        "GNU GPL",
        "GPLv2",
        "GPLv3",
        "GPL-3.0",
    ],
    "lgpl": [
        "GNU Lesser General Public License",
        "GNU Library General Public License",
        "GNU LGPL",
        "LGPL-2.1",
    ],
    "mit": ["MIT License", "MIT-style license", "Expat License"],
    "mpl": ["Mozilla Public License", "Mozilla Public License, v. 2.0", "MPL-2.0"],
    "proprietary": ["proprietary license", "End User License Agreement"],
    "public-domain": ["CC0", "CC0 1.0 Universal", "Unlicense"],
}

# Characteristic sentences of each family's standard notice.
NOTICES = {
    "agpl": [
        "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License"
    ],
    "apache": [
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements.",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND',
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer.",
    ],
    "cc-by": ["creativecommons.org/licenses/by/4.0"],
    "cc-by-nc": ["creativecommons.org/licenses/by-nc/4.0"],
    "cc-by-nd": ["creativecommons.org/licenses/by-nd/4.0"],
    "cc-by-sa": ["creativecommons.org/licenses/by-sa/4.0"],
    "gpl": [
        "you can redistribute it and/or modify it under the terms of the GNU General Public License"
    ],
    "lgpl": [
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License"
    ],
    "mit": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files",
        "The above copyright notice and this permission notice shall be included in all copies or substantial "
        "portions of the Software.",
        "SPDX-License-Identifier: MIT",
    ],
    "mpl": [
        "If a copy of the MPL was not distributed with this file, You can obtain one"
    ],
    "proprietary": [
        "All rights reserved.",
        "Copyright (c) the publisher. All rights reserved.",
        "No part of this publication may be reproduced without prior written permission.",
        "Unauthorized copying of this file is strictly prohibited. Proprietary and confidential.",
    ],
    "public-domain": [
        "This is free and unencumbered software released into the public domain.",
        "This work has been dedicated to the public domain.",
    ],
}

TEMPLATES = {family: NAMES[family] + NOTICES[family] for family in NAMES}

_STATEMENT_TEMPLATES = [
    "Licensed under the {}.",
    "This project is released under the {}.",
    "Distributed under the terms of the {}; see the accompanying file for details.",
    "Text is available under {}, additional terms may apply.",
    "Use of this source code is governed by a {}, either that version or any later version.",
    "License: {}",
]

# Negative examples: licenses outside the listed families, and unrelated sentences that share words with notices.
_OTHER_NAMES = [
    "Artistic License 2.0",
    "Eclipse Public License",
    "Open Font License",
    "same license",
    "site's terms",
]
_HARD_NEGATIVES = [
    "They renewed their driving license before the trip.",
    "The restaurant is licensed to sell wine under a new law.",
    "Researchers at MIT released a study of the general public.",
    "The Apache helicopter landed beside the Apache reservation.",
    "Install version 2.0 of the Apache web server, or version 3.0 or 4.0.",
    "The GNU compiler runs on BSD systems, and so does the Mozilla browser.",
    "All seats are reserved for human rights observers.",
    "The House of Commons debated creative industries and public works.",
    "Please cc me by Monday on any copy of the file.",
    "Permission to land was granted, and parking is free of charge.",
    "The source of the river lies under the public park.",
    "Copyright law differs from one country to the next.",
]
_N_VARIANTS = 6
_NOTICE_HINT_PATTERN = (
    "(?i)licen[cs]|copyright|rights|redistribut|permission|public domain"
)


def build_training_paragraphs(
    docs: DataFrame, n_sample_docs: int = 200, n_background: int = 1500
) -> DataFrame:
    """Generate training rows of `paragraph` and `family` for users without labelled data.

    The rows are common license statements for each name, plus the standard notices augmented with word dropout.
    The `unknown` class consists of unlisted licenses, hard negatives, and at most `n_background` lines without
    licensing keywords, sampled from `n_sample_docs` documents.
    """
    names = NAMES | {UNKNOWN: _OTHER_NAMES}
    statements = [
        [fmt.format(name), family]
        for family in names
        for name in names[family]
        for fmt in _STATEMENT_TEMPLATES
    ]
    notices = [
        [notice, family]
        for family, texts in (NOTICES | {UNKNOWN: _HARD_NEGATIVES}).items()
        for notice in texts
    ]

    def to_dataframe(pairs: list[list[str]]) -> DataFrame:
        df = docs.sparkSession.range(1, numPartitions=1).select(
            explode(nested_literal(pairs, "array<array<string>>"))
        )
        return df.select(
            col("col")[0].alias("paragraph"), col("col")[1].alias("family")
        )

    variants = to_dataframe(notices).withColumn(
        "variant", explode(sequence(lit(0), lit(_N_VARIANTS - 1)))
    )
    sampled_words = F.filter(
        split("paragraph", " "),
        lambda word: pmod(F.hash(word, "variant"), 40) >= col("variant"),
    )
    lines = sample_texts(docs, n_sample_docs).select(
        explode(split("text", "\n")).alias("paragraph")
    )
    negatives = lines.filter(~col("paragraph").rlike(_NOTICE_HINT_PATTERN))
    background = (
        negatives.orderBy(xxhash64("paragraph"))
        .limit(n_background)
        .withColumn("family", lit(UNKNOWN))
    )
    return (
        to_dataframe(statements)
        .union(variants.select(concat_ws(" ", sampled_words), "family"))
        .union(background)
    )
