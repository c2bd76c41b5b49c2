"""Licence notice templates used to train the licence classifier."""

from __future__ import annotations

# Format strings for licence notices. The placeholder takes a licence name.
NOTICE_FORMATS = (
    "Licensed under {}",
    "Licensed under the {}",
    "This work is licensed under the {}",
    "This work is licensed under a {}",
    "Released under the {}",
    "Distributed under the terms of the {}",
    "Content is available under {}",
    "Use of this source code is governed by the {}",
    "License: {}",
    "SPDX-License-Identifier: {}",
)

# Common licence names by family.
LICENSE_NAMES = {
    "agpl": ("GNU Affero General Public License", "AGPL-3.0", "GNU AGPL", "AGPLv3"),
    "apache": (
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache-2.0",
        "Apache License",
    ),
    "bsd": ("BSD License", "BSD 3-Clause License", "BSD-2-Clause", "BSD-style license"),
    "cc-by": (
        "CC BY 4.0",
        "CC BY 3.0",
        "Creative Commons Attribution 4.0 International License",
    ),
    "cc-by-nc": (
        "CC BY-NC 4.0",
        "CC BY-NC",
        "CC BY-NC-SA 4.0",
        "CC BY-NC-ND 3.0",
        "Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "cc-by-nd": (
        "CC BY-ND 4.0",
        "CC BY-ND",
        "Creative Commons Attribution-NoDerivatives License",
    ),
    "cc-by-sa": (
        "CC BY-SA 4.0",
        "CC BY-SA",
        "Creative Commons Attribution-ShareAlike License",
    ),
    "gpl": (
        "GNU General Public License",
        "GNU General Public License, version 2",
        "GNU General Public License, version 3",
        "GPL-2.0",
        "GPL-3.0",
        "GNU GPL",
        "GPLv3",
    ),
    "isc": ("ISC License", "ISC"),
    "lgpl": ("GNU Lesser General Public License", "LGPL-2.1", "LGPL-3.0", "GNU LGPL"),
    "mit": ("MIT License", "MIT Licence", "MIT"),
    "mpl": ("Mozilla Public License, version 2.0", "Mozilla Public License", "MPL-2.0"),
    "public-domain": ("CC0 1.0", "CC0", "Creative Commons Zero", "Unlicense"),
}

# Distinctive phrases from licence texts and standard headers.
LICENSE_PHRASES = {
    "agpl": ("modify it under the terms of the GNU Affero General Public License",),
    "apache": ("http://www.apache.org/licenses/LICENSE-2.0",),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification",
    ),
    "gpl": ("modify it under the terms of the GNU General Public License",),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose",
    ),
    "lgpl": ("modify it under the terms of the GNU Lesser General Public License",),
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy",
    ),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License",
    ),
    "proprietary": (
        "All rights reserved",
        "Alle Rechte vorbehalten",
        "Todos los derechos reservados",
        "Tous droits réservés",
        "Proprietary and confidential",
        "No part of this publication may be reproduced",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain",
        "This work is dedicated to the public domain",
    ),
}

# Hard negatives that resemble notices but name no known family. Placeholders take arbitrary text.
NEGATIVE_TEMPLATES = (
    *NOTICE_FORMATS,
    "Licensed under the {} License, Version 2.0",
    "Released under the {} Public License, version 3",
    "The general public needs a license to fish in {}",
    "She studied {} at MIT and now works on Apache Spark 4.0",
    "Er kam mit {} und blieb",
    "All seats are reserved, and human rights apply to all {}",
    "The gnu is a creative animal that grazes on the commons by {}",
    "Permission is needed to copy or modify this software for any person in {}",
    "The domain of this work is the public use of source code in binary form",
)


def default_templates() -> dict[str, tuple[str, ...]]:
    """Return each family's templates: its names in every notice format, plus its phrases."""
    return {
        family: (
            *(
                fmt.format(name)
                for name in LICENSE_NAMES.get(family, ())
                for fmt in NOTICE_FORMATS
            ),
            *LICENSE_PHRASES.get(family, ()),
        )
        for family in sorted({*LICENSE_NAMES, *LICENSE_PHRASES})
    }
