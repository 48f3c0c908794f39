"""Default name and notice templates for licence scanning."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """A text pattern for a licence label. Key phrases in square brackets are required; other words add to the score.

    Match counts and positions for ``base`` templates are reported separately.
    """

    label: str
    text: str
    base: bool = False


# The names of common public licences, and sentences from their standard notices.
TEMPLATES = (
    Template("mit", "[MIT License]", base=True),
    Template("apache", "[Apache License]", base=True),
    Template("gpl", "[General Public License]", base=True),
    Template(
        "mit",
        "[Permission is hereby granted], [free of charge], to any person obtaining a copy",
    ),
    Template("mit", "[SPDX-License-Identifier: MIT]"),
    Template("apache-2.0", "Licensed under the [Apache License, Version 2.0]"),
    Template("apache-2.0", "[SPDX-License-Identifier: Apache-2.0]"),
    Template("gpl-2.0", "GNU [General Public License, version 2]"),
    Template(
        "gpl-2.0",
        "[General Public License] as published by the Free Software Foundation; either [version 2]",
    ),
    Template("gpl-2.0", "[SPDX-License-Identifier: GPL-2.0]"),
    Template("gpl-3.0", "GNU [General Public License, version 3]"),
    Template(
        "gpl-3.0",
        "[General Public License] as published by the Free Software Foundation, either [version 3]",
    ),
    Template("gpl-3.0", "[SPDX-License-Identifier: GPL-3.0]"),
    Template("lgpl", "GNU [Lesser General Public License]"),
    Template("agpl", "GNU [Affero General Public License]"),
    Template("mpl", "the [Mozilla Public License]"),
    Template(
        "bsd",
        "[Redistribution and use] in [source and binary forms], with or without modification",
    ),
    Template(
        "isc",
        "[Permission to use, copy, modify], and/or distribute this software for [any purpose]",
    ),
    Template(
        "unlicense",
        "This is free and [unencumbered software] released into the [public domain]",
    ),
    Template("cc0", "[CC0 1.0] Universal"),
    Template("cc-by", "under [CC BY 4.0]"),
    Template("cc-by", "[Creative Commons Attribution 4.0] International"),
    Template("cc-by-sa", "under [CC BY-SA] 4.0"),
    Template("cc-by-sa", "[Creative Commons Attribution-ShareAlike]"),
    Template("cc-by-nc", "under [CC BY-NC] 4.0"),
    Template("cc-by-nc", "[Creative Commons Attribution-NonCommercial]"),
    Template("all-rights-reserved", "[All rights reserved]"),
)
