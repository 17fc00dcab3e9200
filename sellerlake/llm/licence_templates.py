"""Matching templates for common licences: standard notices, plus the full text of some short licences."""

from __future__ import annotations

import re
from typing import NamedTuple


class Template(NamedTuple):
    """Reference text for a licence, with its SPDX id (``licence``) and licence ``family``.

    Notices for different licences often differ only in ``name``, so a match must contain that phrase.
    """

    licence: str
    family: str
    text: str
    name: str = ""


# Maps each SPDX id to its family, followed by the names used for it in notices.
_LICENCE_NAMES = {
    "MIT": ("permissive", "the MIT License"),
    "ISC": ("permissive", "the ISC License"),
    "BSD-2-Clause": ("permissive", "the BSD 2-Clause License"),
    "BSD-3-Clause": ("permissive", "the BSD 3-Clause License"),
    "Apache-2.0": (
        "permissive",
        "the Apache License, Version 2.0",
        "the Apache 2.0 License",
    ),
    "BSL-1.0": ("permissive", "the Boost Software License, Version 1.0"),
    "Artistic-1.0": ("permissive", "the Artistic License 1.0"),
    "Artistic-2.0": ("permissive", "the Artistic License 2.0"),
    "EPL-2.0": ("copyleft", "the Eclipse Public License 2.0"),
    "MPL-1.1": ("copyleft", "the Mozilla Public License, version 1.1"),
    "MPL-2.0": ("copyleft", "the Mozilla Public License, version 2.0"),
    "GPL-1.0": ("copyleft", "the GNU General Public License, version 1"),
    "GPL-2.0": ("copyleft", "the GNU General Public License, version 2", "the GPLv2"),
    "GPL-3.0": ("copyleft", "the GNU General Public License, version 3", "the GPLv3"),
    "LGPL-2.0": ("copyleft", "the GNU Library General Public License, version 2"),
    "LGPL-2.1": ("copyleft", "the GNU Lesser General Public License, version 2.1"),
    "LGPL-3.0": ("copyleft", "the GNU Lesser General Public License, version 3"),
    "AGPL-3.0": ("copyleft", "the GNU Affero General Public License, version 3"),
    "GFDL-1.2": ("copyleft", "the GNU Free Documentation License, version 1.2"),
    "GFDL-1.3": ("copyleft", "the GNU Free Documentation License, version 1.3"),
    "CC0-1.0": ("public-domain", "CC0 1.0"),
    "CC-BY-3.0": (
        "permissive",
        "CC BY 3.0",
        "a Creative Commons Attribution 3.0 Unported License",
    ),
    "CC-BY-SA-3.0": (
        "copyleft",
        "CC BY-SA 3.0",
        "a Creative Commons Attribution-ShareAlike 3.0 Unported License",
    ),
    "CC-BY-4.0": (
        "permissive",
        "CC BY 4.0",
        "a Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-SA-4.0": (
        "copyleft",
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC-BY-ND-4.0": (
        "restricted",
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "CC-BY-NC-4.0": (
        "restricted",
        "CC BY-NC 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC-BY-NC-SA-4.0": ("restricted", "CC BY-NC-SA 4.0"),
    "CC-BY-NC-ND-4.0": ("restricted", "CC BY-NC-ND 4.0"),
    "Unlicense": ("public-domain", "the Unlicense"),
    "LicenseRef-All-Rights-Reserved": ("restricted",),
}
_NOTICES = (
    "Licensed under {}.",
    "Released under {}.",
    "This work is licensed under {}.",
    "... is licensed under {}.",
    "... is released under {}.",
    "Distributed under the terms of {}.",
)

_MIT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
    "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
    "to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    "The above copyright notice and this permission notice shall be included in all copies or substantial portions of "
    "the Software.",
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO '
    "THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE "
    "AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF "
    "CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS "
    "IN THE SOFTWARE.",
)
_ISC = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
    "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING '
    "ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, "
    "DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, "
    "WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE "
    "USE OR PERFORMANCE OF THIS SOFTWARE.",
)
_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list "
    "of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright "
    "notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution. "
)
_BSD_THIRD_CLAUSE = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission. "
)
_BSD_DISCLAIMER = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED '
    "WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR "
    "PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, "
    "INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF "
    "SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY "
    "THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING "
    "IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)
_APACHE = (
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
    "with the License. You may obtain a copy of the License at",
    "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed "
    'on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for '
    "the specific language governing permissions and limitations under the License.",
)
_GNU = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public "
    "License as published by the Free Software Foundation, either version {} of the License, or (at your option) any "
    "later version."
)
_GFDL = (
    "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free "
    "Documentation License, Version {} or any later version published by the Free Software Foundation; with no "
    "Invariant Sections, no Front-Cover Texts, and no Back-Cover Texts."
)
_ARTISTIC = (
    "The intent of this document is to state the conditions under which a Package may be copied, such that the "
    "Copyright Holder maintains some semblance of artistic control over the development of the package, while giving "
    "the users of the package the right to use and distribute the Package in a more-or-less customary fashion, plus "
    "the right to make reasonable modifications."
)
_MPL_1 = (
    'The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you may not use '
    "this file except in compliance with the License."
)
_EPL = (
    "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 "
    "which is available at"
)
_LICENCE_TEXTS = {
    "MIT": (_MIT[0], " ".join(_MIT)),
    "ISC": (_ISC[0], " ".join(_ISC)),
    "BSD-2-Clause": (_BSD_CONDITIONS, _BSD_CONDITIONS + _BSD_DISCLAIMER),
    "BSD-3-Clause": (
        _BSD_CONDITIONS + _BSD_THIRD_CLAUSE,
        _BSD_CONDITIONS + _BSD_THIRD_CLAUSE + _BSD_DISCLAIMER,
    ),
    "Apache-2.0": (_APACHE[0], " ".join(_APACHE)),
    "Artistic-1.0": (_ARTISTIC,),
    "EPL-2.0": (_EPL,),
    "MPL-1.1": (_MPL_1,),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "GPL-1.0": (_GNU.format("General", "1"),),
    "GPL-2.0": (_GNU.format("General", "2"),),
    "GPL-3.0": (_GNU.format("General", "3"),),
    "LGPL-2.0": (_GNU.format("Library General", "2"),),
    "LGPL-2.1": (_GNU.format("Lesser General", "2.1"),),
    "LGPL-3.0": (_GNU.format("Lesser General", "3"),),
    "AGPL-3.0": (_GNU.format("Affero General", "3"),),
    "GFDL-1.2": (_GFDL.format("1.2"),),
    "GFDL-1.3": (_GFDL.format("1.3"),),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain.",
    ),
    "LicenseRef-All-Rights-Reserved": (
        "All rights reserved.",
        "Alle Rechte vorbehalten.",
        "Tous droits réservés.",
        "Todos los derechos reservados.",
    ),
}
# Title lines of long licences.
_TITLES = {
    "Apache-2.0": "Apache License Version 2.0, January 2004",
    "BSL-1.0": "Boost Software License - Version 1.0 - August 17th, 2003",
    "Artistic-2.0": "The Artistic License 2.0",
    "EPL-2.0": "Eclipse Public License - v 2.0",
    "MPL-1.1": "Mozilla Public License Version 1.1",
    "MPL-2.0": "Mozilla Public License Version 2.0",
    "GPL-1.0": "GNU General Public License Version 1, February 1989",
    "GPL-2.0": "GNU General Public License Version 2, June 1991",
    "GPL-3.0": "GNU General Public License Version 3, 29 June 2007",
    "LGPL-2.0": "GNU Library General Public License Version 2, June 1991",
    "LGPL-2.1": "GNU Lesser General Public License Version 2.1, February 1999",
    "LGPL-3.0": "GNU Lesser General Public License Version 3, 29 June 2007",
    "AGPL-3.0": "GNU Affero General Public License Version 3, 19 November 2007",
    "GFDL-1.2": "GNU Free Documentation License Version 1.2, November 2002",
    "GFDL-1.3": "GNU Free Documentation License Version 1.3, 3 November 2008",
    "CC0-1.0": "CC0 1.0 Universal",
}
# The phrase that distinguishes related licences: the version, or the grant preceding a shared disclaimer.
_KEY_PHRASE_PATTERN = re.compile(
    r"[Vv]ersion [0-9](\.[0-9])?|[0-9]\.[0-9]|Redistribution and use"
)


def _build_templates(licence: str, family: str, *names: str) -> list[Template]:
    notices = [
        Template(licence, family, notice.format(name), name)
        for name in names
        for notice in _NOTICES
    ]
    other_texts = (
        _TITLES.get(licence),
        f"SPDX-License-Identifier: {licence}",
        *_LICENCE_TEXTS.get(licence, ()),
    )
    return notices + [
        Template(licence, family, text, _extract_key_phrase(text))
        for text in other_texts
        if text
    ]


def _extract_key_phrase(text: str) -> str:
    return match[0] if (match := _KEY_PHRASE_PATTERN.search(text)) else ""


TEMPLATES = tuple(
    template
    for licence, entry in _LICENCE_NAMES.items()
    for template in _build_templates(licence, *entry)
)
