"""Built-in templates for detecting common licences, as (SPDX identifier, text) pairs.

They cover one-line notices, recommended licence headers, the titles of long licences and the texts of short ones.
:func:`gapfold.llm.licenses.scan_licenses` also accepts a custom list in the same format.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

# Licence names as they appear in notices.
_LICENSE_NAMES = {
    "MIT": ["the MIT License"],
    "ISC": ["the ISC License"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "BSD-4-Clause": ["the BSD 4-Clause License"],
    "Apache-2.0": ["the Apache License, Version 2.0"],
    "MPL-1.1": ["the Mozilla Public License, Version 1.1"],
    "MPL-2.0": ["the Mozilla Public License, Version 2.0"],
    "Unlicense": ["the Unlicense"],
    "CC0-1.0": [
        "CC0 1.0",
        "the Creative Commons CC0 1.0 Universal Public Domain Dedication",
    ],
}
_NOTICE_FORMATS = [
    "Licensed under {}.",
    "Released under {}.",
    "This work is distributed under the terms of {}.",
]

# Creative Commons variants (abbreviation to full name) and versions (number to jurisdiction suffix).
_CC_VARIANTS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_CC_VERSIONS = {"3.0": "Unported", "4.0": "International"}

# Name, version and date of each GNU licence. Their titles and headers are otherwise identical.
_GNU_LICENSES = {
    "GPL-1.0": ("General", "1", "February 1989"),
    "GPL-2.0": ("General", "2", "June 1991"),
    "GPL-3.0": ("General", "3", "29 June 2007"),
    "LGPL-2.0": ("Library General", "2", "June 1991"),
    "LGPL-2.1": ("Lesser General", "2.1", "February 1999"),
    "LGPL-3.0": ("Lesser General", "3", "29 June 2007"),
    "AGPL-3.0": ("Affero General", "3", "19 November 2007"),
}
_GNU_TITLE = "GNU {0} Public License Version {1}, {2}"
_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the
GNU {0} Public License as published by the Free Software Foundation, either version {1} of the License, or
(at your option) any later version."""

_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above
copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials
provided with the distribution."""

_BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_BSD_ADVERTISING = """All advertising materials mentioning features or use of this software must display the following
acknowledgement: This product includes software developed by the organization."""

_BSD_DISCLAIMER = """This software is provided by the copyright holders and contributors "as is" and any express or
implied warranties, including, but not limited to, the implied warranties of merchantability and fitness for a
particular purpose are disclaimed. In no event shall the copyright holder or contributors be liable for any direct,
indirect, incidental, special, exemplary, or consequential damages (including, but not limited to, procurement of
substitute goods or services; loss of use, data, or profits; or business interruption) however caused and on any
theory of liability, whether in contract, strict liability, or tort (including negligence or otherwise) arising in
any way out of the use of this software, even if advised of the possibility of such damage."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"""

_MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

_LICENSE_TEXTS = [
    ("MIT", _MIT_GRANT),
    ("ISC", _ISC_GRANT),
    ("BSD-2-Clause", f"{_BSD_CONDITIONS} {_BSD_DISCLAIMER}"),
    ("BSD-3-Clause", f"{_BSD_CONDITIONS} {_BSD_THIRD_CLAUSE} {_BSD_DISCLAIMER}"),
    (
        "BSD-4-Clause",
        f"{_BSD_CONDITIONS} {_BSD_ADVERTISING} {_BSD_THIRD_CLAUSE} {_BSD_DISCLAIMER}",
    ),
    ("Apache-2.0", _APACHE_HEADER),
    (
        "Apache-2.0",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    ),
    ("MPL-1.1", "Mozilla Public License Version 1.1"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("MPL-2.0", _MPL_HEADER),
    ("GFDL-1.2", "GNU Free Documentation License Version 1.2, November 2002"),
    ("GFDL-1.3", "GNU Free Documentation License Version 1.3, 3 November 2008"),
    ("CC0-1.0", "CC0 1.0 Universal"),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
]

# Indicates that no licence is granted. The phrase often appears alongside a licence, which then takes precedence.
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

SPDX_TAG = "SPDX-License-Identifier:"


def _iter_license_names() -> Iterator[tuple[str, list[str]]]:
    yield from _LICENSE_NAMES.items()
    for identifier, (name, version, _) in _GNU_LICENSES.items():
        yield identifier, [f"the GNU {name} Public License, version {version}"]
    for (abbreviation, variant_name), (version, scope) in product(
        _CC_VARIANTS.items(), _CC_VERSIONS.items()
    ):
        full_name = f"a Creative Commons {variant_name} {version} {scope} License"
        yield f"CC-{abbreviation}-{version}", [
            f"CC {abbreviation} {version}",
            full_name,
        ]


def _iter_templates() -> Iterator[tuple[str, str]]:
    for identifier, names in _iter_license_names():
        yield identifier, f"{SPDX_TAG} {identifier}"
        yield from (
            (identifier, notice.format(name))
            for name in names
            for notice in _NOTICE_FORMATS
        )
    for identifier, details in _GNU_LICENSES.items():
        yield from (
            (identifier, template.format(*details))
            for template in (_GNU_TITLE, _GNU_HEADER)
        )
        yield from (
            (identifier, f"{SPDX_TAG} {identifier}-{scope}")
            for scope in ("only", "or-later")
        )
    yield from _LICENSE_TEXTS
    yield ALL_RIGHTS_RESERVED, "All rights reserved."


TEMPLATES = tuple(_iter_templates())
