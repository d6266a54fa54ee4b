"""Templates of common licenses for ``scan_licenses``: full texts, file headers and short notices.

Licenses are named by SPDX identifier, without the 'only' or 'or-later' suffix. The files in
``license_texts`` are reference data for matching; none of them is the license of this library.
"""

from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct

# Copies often omit the appendix after this line, so each text also gets a template without it.
END_OF_TERMS = "END OF TERMS AND CONDITIONS"

# The title and version used in each GNU license's notices, followed by the standard notice formats.
GNU_LICENSES = {
    "AGPL-3.0": ("Affero General", "3"),
    "GPL-1.0": ("General", "1"),
    "GPL-2.0": ("General", "2"),
    "GPL-3.0": ("General", "3"),
    "LGPL-2.0": ("Library General", "2"),
    "LGPL-2.1": ("Lesser General", "2.1"),
    "LGPL-3.0": ("Lesser General", "3"),
}
GNU_NOTICES = [
    "GNU {} Public License, version {}",
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {} "
    "Public License as published by the Free Software Foundation, either version {} of the License",
]

# The Creative Commons licenses, their versions, and the elements used to build their titles.
CC_LICENSES = ["BY", "BY-NC", "BY-NC-ND", "BY-NC-SA", "BY-ND", "BY-SA"]
CC_VERSIONS = ["3.0", "4.0"]
CC_ELEMENTS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}

# The standard headers and one-line notices of the other licenses.
NOTICES = {
    "Apache-2.0": [
        "under the Apache License, Version 2.0",
        'under the Apache License, Version 2.0 (the "License"); you may not use this file except '
        "in compliance with the License. You may obtain a copy of the License at",
    ],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-clause BSD license"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-clause BSD license"],
    "BSL-1.0": ["Boost Software License, Version 1.0"],
    "CC0-1.0": ["CC0 1.0 Universal"],
    "EPL-1.0": ["Eclipse Public License - v 1.0", "Eclipse Public License v1.0"],
    "EPL-2.0": ["Eclipse Public License - v 2.0", "Eclipse Public License 2.0"],
    "GFDL-1.2": ["GNU Free Documentation License, Version 1.2"],
    "GFDL-1.3": ["GNU Free Documentation License, Version 1.3"],
    "LicenseRef-All-Rights-Reserved": ["All rights reserved"],
    "MIT": ["under the MIT License"],
    "MPL-1.1": [
        "The contents of this file are subject to the Mozilla Public License Version 1.1"
    ],
    "MPL-2.0": [
        "subject to the terms of the Mozilla Public License, v. 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file, You can obtain one at",
    ],
}


def build_template_rows() -> list[tuple[str, str]]:
    """Return all templates as sorted (license, text) tuples."""
    files = (resources.files("tallyloom.llm") / "license_texts").iterdir()
    texts = {
        file.name.removesuffix(".txt"): file.read_text(encoding="utf-8")
        for file in files
    }
    terms = {(name, text.partition(END_OF_TERMS)[0]) for name, text in texts.items()}
    rows = list(terms.union(texts.items()))
    rows += [(name, notice) for name, notices in NOTICES.items() for notice in notices]
    for name, title in GNU_LICENSES.items():
        rows += [(name, notice.format(*title)) for notice in GNU_NOTICES]
    for code in CC_LICENSES:
        title = "-".join(CC_ELEMENTS[element] for element in code.split("-"))
        for version in CC_VERSIONS:
            notices = f"CC {code} {version}", f"Creative Commons {title} {version}"
            rows += [(f"CC-{code}-{version}", notice) for notice in notices]
    return sorted(
        rows + [(name, f"SPDX-License-Identifier: {name}") for name in dict(rows)]
    )


def create_license_templates(spark: SparkSession) -> DataFrame:
    """Return the templates as a DataFrame (license, text) that can be extended with custom rows."""
    rows = (struct(*map(lit, row)) for row in build_template_rows())
    return spark.range(0, 1, 1, 1).select(inline(array(*rows))).toDF("license", "text")
