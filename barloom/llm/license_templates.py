"""Templates for common license notices, by family, and synthetic training examples generated from them."""

from __future__ import annotations

import random
from collections.abc import Iterator, Mapping, Sequence

UNKNOWN = "unknown"

# Common names and SPDX identifiers for each license family.
LICENSE_NAMES = {
    "agpl": ["GNU Affero General Public License", "AGPL-3.0", "GNU AGPL"],
    "apache": [
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache-2.0",
        "Apache Software License",
    ],
    "bsd": [
        "BSD License",
        "BSD-2-Clause",
        "BSD-3-Clause",
        "3-Clause BSD License",
        "BSD-style license",
    ],
    "cc-by": [
        "CC BY 4.0",
        "CC BY 3.0",
        "Creative Commons Attribution 4.0 International License",
    ],
    "cc-by-nc": [
        *("CC BY-NC", "CC BY-NC 4.0", "CC BY-NC-SA 4.0", "CC BY-NC-ND 4.0"),
        "Creative Commons Attribution-NonCommercial",
    ],
    "cc-by-nd": [
        "CC BY-ND",
        "CC BY-ND 4.0",
        "Creative Commons Attribution-NoDerivatives",
    ],
    "cc-by-sa": ["CC BY-SA", "CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike"],
    "epl": ["Eclipse Public License", "EPL-1.0", "EPL-2.0"],
    "gfdl": ["GNU Free Documentation License", "GFDL-1.3"],
    "gpl": [
        "GNU General Public License",
        "GPL-2.0",
        "GPL-3.0",
        "GNU GPL",
        "GPLv2 license",
        "GPLv3 license",
    ],
    "isc": ["ISC License"],
    "lgpl": [
        "GNU Lesser General Public License",
        "GNU Library General Public License",
        "LGPL-2.1",
        "LGPL-3.0",
    ],
    "mit": ["MIT License", "MIT Licence", "Expat License"],
    "mpl": ["Mozilla Public License", "MPL-2.0"],
    "public-domain": [
        "CC0 1.0",
        "CC0 Public Domain Dedication",
        "Creative Commons Zero",
    ],
}

# License grant statements, each with a placeholder for the license name.
GRANT_TEMPLATES = [
    "Licensed under {}.",
    "Licensed under the {}.",
    "Released under the {}.",
    "This work is licensed under a {}.",
    "This project is licensed under the {}.",
    "Distributed under the terms of the {}.",
    "Text is available under the {}.",
    "Use of this source code is governed by a {}.",
    "SPDX-License-Identifier: {}",
    "License: {}",
]

_GNU_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the {} "
    "as published by the Free Software Foundation."
)

# Excerpts from each license's standard notice.
NOTICES = {
    "agpl": [_GNU_NOTICE.format("GNU Affero General Public License")],
    "apache": [
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License.",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements.",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met:",
    ],
    "gfdl": [
        "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free "
        "Documentation License.",
    ],
    "gpl": [_GNU_NOTICE.format("GNU General Public License")],
    "isc": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted.",
        "SPDX-License-Identifier: ISC",
    ],
    "lgpl": [_GNU_NOTICE.format("GNU Lesser General Public License")],
    "mit": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction.',
        "SPDX-License-Identifier: MIT",
    ],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
    ],
    "proprietary": [
        "All rights reserved.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
        "No part of this publication may be reproduced without the prior written permission of the publisher.",
    ],
    "public-domain": [
        "This is free and unencumbered software released into the public domain.",
        "This work has been dedicated to the public domain.",
    ],
}

# Synthetic negatives that mention a license or use notice vocabulary without granting or reserving any rights.
MENTION_TEMPLATES = [
    "We compared the {} with several others in class.",
    "What does the {} mean for a small company?",
    "The history of the {} is long and often told.",
    "This work is not licensed under the {}.",
]
HARD_NEGATIVES = [
    "The pilot lost their license after the accident.",
    "The restaurant is licensed to sell wine under the new law.",
    "The prisoner was released under the terms of the agreement.",
    "All seats are reserved, and all rights of way stay open.",
    "The general public was not given permission to enter the library.",
    "They studied software at MIT and later worked on the Apache web server.",
    "A copy of this document is available free of charge from the publisher.",
    "Version 2.0 of the program was released in the spring.",
    "Creative work is distributed unevenly, by any measure.",
    "The domain was public for a year, and the source of the files is unknown.",
]

_CONTEXT_SNIPPETS = [
    "Copyright (c) 2020 The Authors.",
    "See the LICENSE file for details.",
    "version 3",
    "version 2 or later",
]
_FILLER_WORDS = "the of and to a in is that for it as with be by on this are or from was at not".split()


def templates() -> dict[str, list[str]]:
    """Return all grant statements and standard notices for each license family."""
    grants = {
        family: [grant.format(name) for name in names for grant in GRANT_TEMPLATES]
        for family, names in LICENSE_NAMES.items()
    }
    return {
        family: grants.get(family, []) + NOTICES.get(family, [])
        for family in sorted(LICENSE_NAMES | NOTICES)
    }


def _augment_text(text: str, rng: random.Random) -> str:
    """Add realistic noise by randomly dropping words from long texts and adding surrounding filler and context."""
    tokens = text.split()
    if len(tokens) > 15:
        tokens = [token for token in tokens if rng.random() > 0.05]
    filler = [
        rng.choice(_FILLER_WORDS) if rng.random() < 0.4 else "xx"
        for _ in range(rng.choice([0, 0, 6, 60]))
    ]
    return " ".join(
        [
            *filler,
            "xx",
            *tokens,
            *rng.sample(_CONTEXT_SNIPPETS, rng.choice([0, 0, 1, 2])),
        ]
    )


def generate_examples(
    family_templates: Mapping[str, Sequence[str]], n_per_family: int, seed: int
) -> Iterator[tuple[str, str]]:
    """Yield (paragraph, family) examples: augmented templates, plus four kinds of negatives labeled ``unknown``."""
    rng = random.Random(seed)
    for family, texts in family_templates.items():
        # Weight by length so that the many one-line grants do not dominate the standard notices.
        for text in rng.choices(
            texts, [len(text.split()) ** 1.5 + 10 for text in texts], k=n_per_family
        ) + list(texts):
            prefix = (
                "All rights reserved. "
                if rng.random() < 0.2 and "proprietary" in family_templates
                else ""
            )
            yield prefix + _augment_text(text, rng), family
    names = [name for names in LICENSE_NAMES.values() for name in names]
    vocabulary = sorted(
        {
            word
            for texts in family_templates.values()
            for text in texts
            for word in text.split()
        }
    )
    for _ in range(n_per_family):
        yield _augment_text(rng.choice(HARD_NEGATIVES), rng), UNKNOWN
        yield _augment_text(
            rng.choice(MENTION_TEMPLATES).format(rng.choice(names)), rng
        ), UNKNOWN
        yield _augment_text(
            rng.choice(GRANT_TEMPLATES).format(
                rng.choice(["xx", "xx License", "xx Public License"])
            ),
            rng,
        ), UNKNOWN
        yield _augment_text(
            " xx ".join(rng.choices(vocabulary, k=rng.choice([0, 0, 1, 5]))), rng
        ), UNKNOWN
