"""Wording of common licences and licence notices, as published. Years and holders lie in lines that are not compared.

Longer licences are in the folder ``licences``, one file each, named by SPDX identifier.
"""

import re
from importlib.resources import files

MIT = """MIT License

Copyright (c) <year> <copyright holders>

Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC = """ISC License

Copyright <year> <owner>

Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

ZERO_BSD = """BSD Zero Clause License

Copyright (C) <year> by <author>

Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

#: Titles that short licences go by; an empty one stands for a text without a title.
TITLES = {
    "MIT": ["", "MIT", "MIT License", "The MIT License", "MIT License (MIT)", "The MIT License (MIT)", "This software is released under the MIT License"],
    "ISC": ["", "ISC License", "The ISC License", "ISC License (ISC)", "The ISC License (ISC)"],
    "0BSD": ["", "BSD Zero Clause License", "Zero-Clause BSD", "BSD 0-Clause License", "0BSD"],
    "BSD-2-Clause": ["", "BSD License", "The BSD License", "BSD 2-Clause License", "The BSD 2-Clause License", 'BSD 2-Clause "Simplified" License', "Simplified BSD License"],
    "BSD-3-Clause": [
        "", "BSD License", "The BSD License", "BSD 3-Clause License", "The BSD 3-Clause License", 'BSD 3-Clause "New" or "Revised" License',
        "New BSD License", "Revised BSD License", "Modified BSD License",
    ],
    "BSL-1.0": ["", "Boost Software License - Version 1.0 - August 17th, 2003", "Boost Software License 1.0"],
    "Zlib": ["", "zlib License", "The zlib License"],
    "Unlicense": ["", "The Unlicense", "Unlicense"],
}

#: Licences that come with their own title. The text of a GNU licence alone allows no later version.
TITLED = [
    "Apache-2.0", "GPL-1.0-only", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.0-only", "LGPL-2.1-only", "LGPL-3.0-only",
    "MPL-1.1", "MPL-2.0", "CC0-1.0", "CC-BY-SA-4.0",
]


def _published(name: str) -> str:
    return files("onomast.llm").joinpath("licences", f"{name}.txt").read_text("utf-8")


def _short_texts(name: str) -> list[str]:
    """A short licence without its title, in the forms in use."""
    if name in ("MIT", "ISC", "0BSD"):
        text = {"MIT": MIT, "ISC": ISC, "0BSD": ZERO_BSD}[name].split("\n\n", 2)[2]
        return [text, text.replace("this permission notice shall", "this permission notice (including the next paragraph) shall"), text.replace("and/or distribute", "and distribute")]
    text = _published(name).removeprefix(TITLES[name][1])
    return [text, re.sub(r"(?m)^\d\. ", "", text), text.partition("For more information, please refer to")[0]]


def _titled_texts(name: str) -> list[str]:
    """A licence with and without the advice on its use that follows its terms."""
    text = _published(name)
    terms, end, _ = text.partition("END OF TERMS AND CONDITIONS")
    return [text, terms + end, terms]


def _whole_licences() -> list[tuple[str, str]]:
    short = [(name, f"{title}\n\n{text}") for name, titles in TITLES.items() for text in dict.fromkeys(_short_texts(name)) for title in titles]
    return short + [(name, text) for name in TITLED for text in dict.fromkeys(_titled_texts(name))]


#: Notice for the top of a file, the last part of the licence's advice on its use.
APACHE_FILE_HEADER = "Licensed under the Apache License" + _published("Apache-2.0").rpartition("Licensed under the Apache License")[2]

#: SPDX identifier and wording; a licence can have several forms and notices.
KNOWN_LICENCES = [
    *_whole_licences(),
    ("Apache-2.0", APACHE_FILE_HEADER),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Released under CC0 1.0 Universal."),
]

#: Every wording above has one of these in it, however it is spelled.
LICENCE_MARKS = ["licen", "permission", "cc0", "redistribution", "unencumbered"]

#: Spellings that count as the same, applied to lower-case words that are parted by single spaces.
EQUIVALENT_SPELLINGS = [
    ("licence", "license"),
    ("licenced", "licensed"),
    ("sub license", "sublicense"),
    ("non infringement", "noninfringement"),
    ("non commercial", "noncommercial"),
    ("copyright owner", "copyright holder"),
    ("copyright owners", "copyright holders"),
    ("version 2 0", "version 2"),
    ("version 3 0", "version 3"),
    ("v2", "version 2"),
    ("v3", "version 3"),
    ("favour", "favor"),
    ("organisation", "organization"),
    ("per cent", "percent"),
    ("https", "http"),
    ("gnu org philosophy why not lgpl", "gnu org licenses why not lgpl"),
]

#: Parts that differ from copy to copy of a licence (parties named in it, a former address), and what stands for them. They are
#: applied after the spellings.
CHANGING_PARTS = [
    (r" neither the names? of (?:\S+ ){1,30}?nor the names? of (?:\S+ ){1,4}?may be used ", " neither the name of the holder nor the names of its contributors may be used "),
    (r" software is provided by (?:\S+ ){1,30}?as is ", " software is provided by the holder as is "),
    (r" as is and (?:\S+ ){1,12}?disclaims? all warranties ", " as is and the author disclaims all warranties "),
    (r" in no event shall (?:\S+ ){1,30}?be liable ", " in no event shall the holder be liable "),
    (r" (?:51 franklin|59 temple|675 mass) (?:\S+ ){1,10}?usa ", " "),
]
