"""Text templates for well-known public licenses and the notices that reference them."""

from typing import NamedTuple


class Template(NamedTuple):
    """A license text or rights notice. ``license`` is the SPDX identifier where one exists.

    A match may omit some of the ``text`` but must contain all ``key_words``, which distinguish the
    license from others with nearly identical wording.
    """

    license: str
    text: str
    key_words: str = ""


# Common notice prefixes, and each license's SPDX identifier, common name and required keywords.
_NOTICE_PREFIXES = (
    "licensed under",
    "released under",
    "distributed under the terms of",
)
_LICENSE_NAMES = (
    ("MIT", "the MIT License", "MIT"),
    ("ISC", "the ISC License", "ISC"),
    ("Apache-2.0", "the Apache License, Version 2.0", "Apache 2"),
    ("MPL-2.0", "the Mozilla Public License, Version 2.0", "Mozilla 2"),
    ("AGPL-3.0", "the GNU Affero General Public License, version 3", "Affero 3"),
    ("CC0-1.0", "CC0 1.0", "CC0"),
    *((f"BSD-{n}-Clause", f"the BSD {n}-Clause License", f"BSD {n}") for n in (2, 3)),
    *(
        (f"GPL-{n}.0", f"the GNU General Public License, version {n}", f"GNU {n}")
        for n in (2, 3)
    ),
    *(
        (
            f"LGPL-{n:.1f}",
            f"the GNU Lesser General Public License, version {n}",
            f"Lesser {n}",
        )
        for n in (2.1, 3)
    ),
    *(
        (f"CC-{terms}-{n}.0", f"CC {terms} {n}.0", f"CC {terms} {n}")
        for terms in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
        for n in (3, 4)
    ),
)

# Standard license texts and file headers, as published by the license stewards.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software. THE
SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.
IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies."""
_BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: Redistributions of source code must retain
the above copyright notice, this list of conditions and the following disclaimer. Redistributions in
binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""
_BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""
_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
file except in compliance with the License. You may obtain a copy of the License at Unless required
by applicable law or agreed to in writing, software distributed under the License is distributed on
an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the
License for the specific language governing permissions and limitations under the License."""
_GNU = """is free software: you can redistribute it and/or modify it under the terms of the GNU {}
General Public License as published by the Free Software Foundation, either version {} of the
License, or (at your option) any later version."""
_MOZILLA = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
If a copy of the MPL was not distributed with this file, You can obtain one"""
_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is
free to copy, modify, publish, use, compile, sell, or distribute this software, either in source
code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
means."""

TEMPLATES = (
    Template("MIT", _MIT),
    Template("ISC", _ISC),
    Template("BSD-2-Clause", _BSD),
    Template("BSD-3-Clause", f"{_BSD} {_BSD_THIRD_CLAUSE}", "endorse promote"),
    Template("Apache-2.0", _APACHE, "Apache"),
    Template("GPL-2.0", _GNU.format("", 2), "GNU 2"),
    Template("GPL-3.0", _GNU.format("", 3), "GNU 3"),
    Template("LGPL-2.1", _GNU.format("Lesser", 2.1), "Lesser 2.1"),
    Template("LGPL-3.0", _GNU.format("Lesser", 3), "Lesser 3"),
    Template("AGPL-3.0", _GNU.format("Affero", 3), "Affero 3"),
    Template("MPL-2.0", _MOZILLA, "Mozilla"),
    Template("Unlicense", _UNLICENSE),
    Template("All-Rights-Reserved", "All rights reserved."),
    *(
        Template(spdx_id, f"{prefix} {name}", key_words)
        for spdx_id, name, key_words in _LICENSE_NAMES
        for prefix in _NOTICE_PREFIXES
    ),
)
