"""Texts by which works name their licence, under the name of the licence.

Words between ``**`` tell one licence from another: its name, its version, or a
clause that only it has.
"""

from itertools import product

LEADS = ["Licensed under", "Released under", "Distributed under", "Available under", "Under the terms of the"]
SHARED_TEXT = "Everyone is permitted to copy and distribute verbatim copies of this license document, but changing it is not allowed."


def _short(*names: str) -> list[str]:
    """One-line notices with each way to write a licence's name."""
    return [f"{lead} {name}" for name in names for lead in LEADS]


def _versions(name: str, version: str, marks: tuple[str, ...] = ("version ", "v", "v ", "")) -> list[str]:
    return [f"{name} **{mark}{version}**" for mark in marks]


def _gnu(name: str, short: str, version: str) -> list[str]:
    ways = [f"**{short}v{version}**", *_versions(f"**{short}**", version)]
    ways += _versions(f"**GNU {name}** License", version, ("version ", "v", "v "))
    return [f"This work is licensed under the **GNU {name}** License, **version {version}**.", *_short(*ways)]


def _gnu_header(subject: str, name: str, version: str) -> str:
    return (
        f"This {subject} is free software: you can redistribute it and/or modify it under the terms of the **GNU {name}** "
        f"License as published by the Free Software Foundation, either **version {version}** of the License, or (at your "
        "option) any later version."
    )


def _gnu_text(name: str, version: str, date: str) -> str:
    return f"**GNU {name}** License **Version {version}**, {date} Free Software Foundation, Inc. {SHARED_TEXT}"


def _bsd(clauses: list[str]) -> list[str]:
    """The text with clauses after the second one, with and without their numbers."""
    start = (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: Redistributions of source code must retain the above copyright notice, this list "
        "of conditions and the following disclaimer. Redistributions in **binary** form must reproduce the above "
        "copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
        "materials **provided** with the distribution."
    )
    end = "THIS SOFTWARE IS **PROVIDED** BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES"
    numbered = [f"**{i}**. {c}" for i, c in enumerate(clauses, 3)]
    return [" ".join([start, *x, end]) for x in ([clauses, numbered] if clauses else [clauses])]


NO_ENDORSEMENT = (
    "**Neither** the name of the copyright holder nor the names of its contributors may be used to **endorse** or "
    "**promote** products derived from this software without specific prior written permission."
)
ADVERTISING = (
    "All **advertising** materials mentioning features or use of this software must display the following "
    "acknowledgement: This product includes software developed by the organization."
)

NOTICES: dict[str, str | list[str]] = {
    "MIT": ["Released under the **MIT** License.", *_short("**MIT** License")],
    "MIT-0": _short("**MIT-0**", "**MIT No Attribution**"),
    "Apache-2.0": [
        "Licensed under the **Apache** License, Version **2.0**.",
        *_short(*_versions("**Apache** License", "2.0"), *_versions("**Apache**", "2.0")),
    ],
    "Apache-1.1": _short(*_versions("**Apache** License", "1.1"), *_versions("**Apache** Software License", "1.1")),
    "Apache-1.0": _short(*_versions("**Apache** License", "1.0"), *_versions("**Apache** Software License", "1.0")),
    "BSD": _short("**BSD** License"),
    "BSD-2-Clause": _short("**BSD 2-Clause**", "**2-Clause BSD**", "**Simplified BSD**", "**FreeBSD** License"),
    "BSD-3-Clause": _short("**BSD 3-Clause**", "**3-Clause BSD**", "**New BSD**", "**Modified BSD**", "**Revised BSD**"),
    "BSD-4-Clause": _short("**BSD 4-Clause**", "**4-Clause BSD**", "**Original BSD**"),
    "ISC": _short("**ISC** License"),
    "MPL-2.0": _short(*_versions("**Mozilla Public** License", "2.0"), *_versions("**MPL**", "2.0")),
    "MPL-1.1": _short(*_versions("**Mozilla Public** License", "1.1"), *_versions("**MPL**", "1.1")),
    "GPL": _short("**GNU General Public** License", "**GPL**"),
    "GPL-2.0": _gnu("General Public", "GPL", "2"),
    "GPL-3.0": _gnu("General Public", "GPL", "3"),
    "LGPL": _short("**GNU Lesser General Public** License", "**GNU Library General Public** License", "**LGPL**"),
    "LGPL-2.1": _gnu("Lesser General Public", "LGPL", "2.1"),
    "LGPL-3.0": _gnu("Lesser General Public", "LGPL", "3"),
    "AGPL-3.0": _gnu("Affero General Public", "AGPL", "3"),
    "CC0-1.0": _short("**CC0**", "**Creative Commons Zero**"),
    "Unlicense": _short("**Unlicense**"),
    "all-rights-reserved": "All rights reserved.",
    "MIT-text": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions: The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software."
    ),
    "Apache-2.0-header": (
        "Licensed under the **Apache** License, Version **2.0** (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
        "software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS "
        "OF ANY KIND, either express or implied."
    ),
    "Apache-2.0-text": (
        "**Apache** License Version **2.0**, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, "
        "REPRODUCTION, AND DISTRIBUTION"
    ),
    "BSD-2-Clause-text": _bsd([]),
    "BSD-3-Clause-text": _bsd([NO_ENDORSEMENT]),
    "BSD-4-Clause-text": _bsd([ADVERTISING, NO_ENDORSEMENT]),
    "GPL-2.0-header": _gnu_header("program", "General Public", "2"),
    "GPL-3.0-header": _gnu_header("program", "General Public", "3"),
    "LGPL-2.1-header": _gnu_header("library", "Lesser General Public", "2.1"),
    "LGPL-3.0-header": _gnu_header("library", "Lesser General Public", "3"),
    "AGPL-3.0-header": _gnu_header("program", "Affero General Public", "3"),
    "GPL-2.0-text": _gnu_text("General Public", "2", "June 1991 Copyright (C) 1989, 1991"),
    "GPL-3.0-text": _gnu_text("General Public", "3", "29 June 2007 Copyright (C) 2007"),
    "LGPL-2.1-text": _gnu_text("Lesser General Public", "2.1", "February 1999 Copyright (C) 1991, 1999"),
    "LGPL-3.0-text": _gnu_text("Lesser General Public", "3", "29 June 2007 Copyright (C) 2007"),
    "AGPL-3.0-text": _gnu_text("Affero General Public", "3", "19 November 2007 Copyright (C) 2007"),
    "MPL-2.0-header": (
        "This Source Code Form is subject to the terms of the **Mozilla Public** License, v. **2.0**. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."
    ),
    "MPL-2.0-text": (
        "**Mozilla Public** License Version **2.0** 1. Definitions 1.1. \"Contributor\" means each individual or legal "
        "entity that creates, contributes to the creation of, or owns Covered Software."
    ),
    "CC0-1.0-header": (
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."
    ),
    "CC0-1.0-text": (
        "The laws of most jurisdictions throughout the world automatically confer exclusive Copyright and Related Rights "
        "(defined below) upon the creator and subsequent owner(s) (each and all, an \"owner\") of an original work of "
        "authorship and/or a database (each, a \"Work\")."
    ),
    "Unlicense-text": (
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, "
        "use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any "
        "purpose, commercial or non-commercial, and by any means."
    ),
    "ISC-text": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies."
    ),
}

SPELLINGS = {
    "BY": ["Attribution"],
    "NC": ["NonCommercial", "Non-Commercial"],
    "SA": ["ShareAlike", "Share Alike"],
    "ND": ["NoDerivatives", "NoDerivs", "No Derivatives", "No Derivative Works"],
}
for _terms, _version in product(
    ["BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"], ["1.0", "2.0", "2.5", "3.0", "4.0"]
):
    _names = [f"**Creative Commons {' '.join(x)} {_version}**" for x in product(*(SPELLINGS[t] for t in _terms.split("-")))]
    NOTICES[f"CC-{_terms}-{_version}"] = [
        *(f"This work is licensed under a {n} International License." for n in _names),
        *_short(f"**CC {_terms} {_version}**", *_names),
    ]
    NOTICES[f"CC-{_terms}-{_version}-text"] = [
        "By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and conditions "
        f"of this {n} International Public License"
        for n in _names
    ]
