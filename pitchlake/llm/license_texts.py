"""Known licence texts and notices by SPDX identifier.

Whole texts are read from the files in `licenses/`, which are named by identifier.
A text alone doesn't say whether later versions are allowed too, so it counts as "only".
"""

from __future__ import annotations

import re
from importlib.resources import files

#: What follows these lines is advice on using the licence, which many copies leave out.
ENDINGS = re.compile(r"(?<=END OF TERMS AND CONDITIONS)\s|^ADDENDUM: How to use this License", re.M)

MIT = """MIT License

Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC = """ISC License

Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

NOTICES = {
    "MIT": [MIT, MIT.partition("\n")[2], "Released under the MIT License.", "Licensed under the MIT License."],
    "ISC": [ISC, ISC.partition("\n")[2], "Licensed under the ISC License."],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.", "SPDX-License-Identifier: Apache-2.0"],
    "GPL-3.0-only": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is licensed under the GNU General Public License, version 3.",
        "SPDX-License-Identifier: GPL-3.0-only",
    ],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "This work is licensed under CC BY-NC 4.0."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under CC BY 4.0."],
}


def common_forms(name: str, text: str) -> list[str]:
    """The text as published and as it is often copied: without advice, preface or list numbers."""
    forms = [text, ENDINGS.split(text, maxsplit=1)[0]]
    if name == "CC0-1.0":
        forms.append(text[text.index("Statement of Purpose"):])
    if name.startswith("BSD-"):
        forms.append(re.sub(r"^[0-9]\. ", "", text, flags=re.M))
    return list(dict.fromkeys(forms))


def full_texts() -> dict[str, str]:
    """Every whole text in `licenses/`, and BSD-2-Clause, which is BSD-3-Clause without its third clause."""
    found = {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in files(__package__).joinpath("licenses").iterdir() if f.name.endswith(".txt")}
    return found | {"BSD-2-Clause": re.sub(r"^3\. .*?\n\n", "\n", found["BSD-3-Clause"], flags=re.M | re.S)}


LICENSES = {name: list(texts) for name, texts in NOTICES.items()}
for _name, _text in full_texts().items():
    LICENSES.setdefault(_name, []).extend(common_forms(_name, _text))
