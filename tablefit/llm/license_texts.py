"""Known licences: their public texts, and the one-line notices that refer to them.

Names are SPDX identifiers. Long texts are files in ``license_files``, named
after their licence. Copyright lines don't matter, since matching ignores them.
"""

import re
from importlib.resources import files

NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Released under the Apache License 2.0."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
]

MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation
the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS
IN THE SOFTWARE.
"""

ISC_GRANT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted"""

ISC_DISCLAIMER = """
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING
ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS,
WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE
USE OR PERFORMANCE OF THIS SOFTWARE.
"""

ISC = f"""{ISC_GRANT}, provided that the above copyright notice and this permission notice appear in all copies.
{ISC_DISCLAIMER}"""

ZLIB = """
This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held
liable for any damages arising from the use of this software.

Permission is granted to anyone to use this software for any purpose, including commercial applications, and to
alter it and redistribute it freely, subject to the following restrictions:

1. The origin of this software must not be misrepresented; you must not claim that you wrote the original
software. If you use this software in a product, an acknowledgment in the product documentation would be
appreciated but is not required.
2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the original
software.
3. This notice may not be removed or altered from any source distribution.
"""

END_OF_TERMS = "END OF TERMS AND CONDITIONS"


def long_texts() -> list[tuple[str, str]]:
    """The texts in ``license_files``, also without the advice that follows the terms of some."""
    found = []
    for file in sorted(files(__package__).joinpath("license_files").iterdir(), key=lambda f: f.name):
        name, text = file.name.removesuffix(".txt"), file.read_text(encoding="utf-8")
        terms, end, _ = text.partition(END_OF_TERMS)
        found += [(name, t) for t in dict.fromkeys([text, terms + end, terms])]
    return found


def bsd_texts(regents: str) -> list[tuple[str, str]]:
    """The BSD licences for any copyright holder, with numbered clauses and without numbers."""
    text = regents.replace("the University nor", "the copyright holder nor").replace("THE REGENTS AND", "THE COPYRIGHT HOLDERS AND")
    text = text.replace("THE REGENTS OR", "THE COPYRIGHT HOLDER OR")
    two = re.sub(r"(?s)^3\. .*?\n\n", "\n", text, flags=re.M)
    both = [("BSD-3-Clause", text), ("BSD-2-Clause", two)]
    return both + [(name, re.sub(r"(?m)^\d\. ", "", t)) for name, t in both]


LONG_TEXTS = long_texts()

LICENSE_TEXTS = [
    *NOTICES,
    *LONG_TEXTS,
    *bsd_texts(dict(LONG_TEXTS)["BSD-3-Clause"]),
    ("MIT", MIT),
    ("MIT", "MIT License" + MIT),
    ("MIT", "The MIT License (MIT)" + MIT),
    ("ISC", ISC),
    ("ISC", "ISC License" + ISC),
    ("ISC", ISC.replace("and/or", "and")),
    ("ISC", "ISC License" + ISC.replace("and/or", "and")),
    ("0BSD", f"{ISC_GRANT}. {ISC_DISCLAIMER}"),
    ("Zlib", ZLIB),
    ("Zlib", "zlib License" + ZLIB),
]
