"""Find licence notices in documents by min-hash over overlapping windows.

Texts and notices are read as lower-case words without punctuation.  Every run
of five words is a window; its min-hashes over runs of three words are compared
with those of the notices' windows, one band for each hash.  A notice that
keeps any five words in a row is retrieved with certainty, and one whose best
window shares half of its runs with a chance of 0.94.  Around each hit the
notice's runs are then looked for exactly, and what share is there decides.
Notices of a few words, SPDX tags and links to a licence are too short for
windows; patterns read them.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tickerlens.llm.buffers import flat_utf8, text_slices
from tickerlens.llm.shingles import mix, shingle_hashes, word_hashes
from tickerlens.llm.staging import read_table

_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
    "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer "
    "in the documentation and/or other materials provided with the distribution. "
)
_BSD_NAMES = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived "
    "from this software without specific prior written permission. "
)
_BSD_DISCLAIMER = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT '
    "LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT "
    "HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT "
    "LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY "
    "THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF "
    "THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)

# Version 3 of the GNU licences names its sibling here; as a passage of its own it is not taken for a notice of that one.
_COMBINED = (
    "Notwithstanding any other provision of this License, you have permission to link or combine any covered work with a work licensed "
    "under version 3 of the GNU {} into a single combined work, and to convey the resulting work."
)


def _gnu(kind: str, version: str, date: str, thing: str = "program") -> tuple[str, ...]:
    """The file header of a GNU licence, and how its full text begins."""
    return (
        f"This {thing} is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} as published by "
        f"the Free Software Foundation, either version {version} of the License, or (at your option) any later version.",
        f"This {thing} is free software; you can redistribute it and/or modify it under the terms of the GNU {kind} "
        f"version {version} as published by the Free Software Foundation.",
        f"GNU {kind} Version {version}, {date}",
    )


# Creative Commons licences: the short name, and the elements of the long one.
COMMONS = {
    "BY": ("Attribution",),
    "BY-SA": ("Attribution", "ShareAlike"),
    "BY-NC": ("Attribution", "NonCommercial"),
    "BY-ND": ("Attribution", "NoDerivatives"),
    "BY-NC-SA": ("Attribution", "NonCommercial", "ShareAlike"),
    "BY-NC-ND": ("Attribution", "NonCommercial", "NoDerivatives"),
}
COMMONS_VERSIONS = {"3.0": "Unported", "4.0": "International"}


def _creative_commons(short: str, name: str, version: str, reach: str) -> tuple[str, ...]:
    """The usual sentences for a Creative Commons licence and, from version 4.0 on, how its full text begins."""
    sentences = (f"Licensed under CC {short} {version}.", f"licensed under a Creative Commons {name} {version} {reach} License")
    opening = (
        f"By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and conditions of this "
        f"Creative Commons {name} {version} {reach} Public License"
    )
    return (*sentences, opening) if version == "4.0" else sentences


# Notices as their licences word them, by SPDX identifier: short licences in full, file headers, and the
# passages by which the full texts of long licences are known.
NOTICES = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
        '(the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, '
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
        "subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or "
        'substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING '
        "BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE "
        "AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, "
        "ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.",
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ),
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. '
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in "
        'writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either '
        "express or implied. See the License for the specific language governing permissions and limitations under the License.",
        "Licensed under the Apache License, Version 2.0.",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
        "Subject to the terms and conditions of this License, each Contributor hereby grants to You a perpetual, worldwide, non-exclusive, "
        "no-charge, royalty-free, irrevocable copyright license to reproduce, prepare Derivative Works of, publicly display, publicly perform, "
        "sublicense, and distribute the Work and such Derivative Works in Source or Object form.",
        "You may reproduce and distribute copies of the Work or Derivative Works thereof in any medium, with or without modifications, and in "
        "Source or Object form, provided that You meet the following conditions",
    ),
    "GPL-2.0": (
        "licensed under the GNU General Public License, version 2.",
        *_gnu("General Public License", "2", "June 1991"),
        "You may copy and distribute verbatim copies of the Program's source code as you receive it, in any medium, provided that you "
        "conspicuously and appropriately publish on each copy an appropriate copyright notice and disclaimer of warranty",
        "You may not copy, modify, sublicense, or distribute the Program except as expressly provided under this License.",
    ),
    "GPL-3.0": (
        "licensed under the GNU General Public License, version 3.",
        *_gnu("General Public License", "3", "29 June 2007"),
        _COMBINED.format("Affero General Public License"),
    ),
    "LGPL-2.1": (
        "licensed under the GNU Lesser General Public License, version 2.1.",
        *_gnu("Lesser General Public License", "2.1", "February 1999", "library"),
        *_gnu("Lesser General Public License", "2.1", "February 1999"),
    ),
    "LGPL-3.0": (
        "licensed under the GNU Lesser General Public License, version 3.",
        *_gnu("Lesser General Public License", "3", "29 June 2007", "library"),
        *_gnu("Lesser General Public License", "3", "29 June 2007"),
    ),
    "AGPL-3.0": (
        "licensed under the GNU Affero General Public License, version 3.",
        *_gnu("Affero General Public License", "3", "19 November 2007"),
        _COMBINED.format("General Public License"),
    ),
    # The first sentence alone is shared with BSD-2-Clause; where no more of the text is there, it counts for the more common of the two.
    "BSD-3-Clause": (
        _BSD_CONDITIONS + _BSD_NAMES + _BSD_DISCLAIMER,
        _BSD_CONDITIONS + _BSD_NAMES,
        _BSD_CONDITIONS.partition(":")[0],
    ),
    "BSD-2-Clause": (_BSD_CONDITIONS + _BSD_DISCLAIMER, _BSD_CONDITIONS),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this "
        "file, You can obtain one at https://mozilla.org/MPL/2.0/.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        'Mozilla Public License Version 2.0 1. Definitions 1.1. "Contributor" means each individual or legal entity',
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the "
        'above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL '
        "WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE "
        "LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, "
        "WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS "
        "SOFTWARE.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    ),
    **{
        f"CC-{short}-{version}": _creative_commons(short, "-".join(parts), version, reach)
        for short, parts in COMMONS.items()
        for version, reach in COMMONS_VERSIONS.items()
    },
    "CC0-1.0": ("has waived all copyright and related or neighboring rights to", "Creative Commons Legal Code CC0 1.0 Universal"),
    "EPL-2.0": (
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at "
        "https://www.eclipse.org/legal/epl-2.0/",
        'Eclipse Public License - v 2.0 THE ACCOMPANYING PROGRAM IS PROVIDED UNDER THE TERMS OF THIS ECLIPSE PUBLIC LICENSE ("AGREEMENT").',
    ),
    "BSL-1.0": (
        "Distributed under the Boost Software License, Version 1.0. (See accompanying file LICENSE_1_0.txt or copy at "
        "http://www.boost.org/LICENSE_1_0.txt)",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying "
        'documentation covered by this license (the "Software") to use, reproduce, display, distribute, execute, and transmit the Software, and '
        "to prepare derivative works of the Software, and to permit third-parties to whom the Software is furnished to do so",
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, compile, sell, or "
        "distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means.",
        "This is free and unencumbered software released into the public domain",
    ),
}


def _gnu_name(letter: str, word: str, version: str) -> str:
    long = rf"GNU\s+{word}General\s+Public\s+Licen[cs]e(?:\s+\({letter}GPL\))?"
    return rf"(?:(?:{long}|(?:GNU\s+)?{letter}GPL){_VERSION}{version}|(?:version\s+|v){version}\s+of\s+the\s+(?:{long}|(?:GNU\s+)?{letter}GPL))"


def _commons_name(short: str, parts: tuple[str, ...], version: str) -> str:
    version = version.replace(".", r"\.")
    long = r"[\s-]+".join(re.sub(r"(?<=[a-z])(?=[A-Z])", r"[\\s-]?", part) for part in parts)
    return rf"(?:CC[\s-]{short}[\s-]{version}|Creative\s+Commons\s+{long}{_VERSION}{version})"


# How licences are called in a few words and in SPDX tags.
_VERSION = r"[\s,-]*(?:version\s*|v\.?\s*)?"
_LICENSE = r"(?:[\s-]+Licen[cs]e)?"
NAMES = {
    "MIT": r"(?:(?:MIT|Expat)(?:[\s/]+(?:X11|Expat))?(?:\s+Licen[cs]es?|(?=\s*(?:$|[^\w\s-]|\n|(?:and|or)\s))))",
    "Apache-2.0": rf"Apache(?:\s+Software)?{_LICENSE}{_VERSION}2(?:\.0)?",
    "GPL-2.0": _gnu_name("", "", r"2(?:\.0)?"),
    "GPL-3.0": _gnu_name("", "", r"3(?:\.0)?"),
    "LGPL-2.1": _gnu_name("L", r"Lesser\s+", r"2\.1"),
    "LGPL-3.0": _gnu_name("L", r"Lesser\s+", r"3(?:\.0)?"),
    "AGPL-3.0": _gnu_name("A", r"Affero\s+", r"3(?:\.0)?"),
    "BSD-3-Clause": r"(?:BSD[\s-]+(?:3|three)[\s-]+Clause|(?:3|three)[\s-]+Clause\s+BSD|(?:new|modified|revised)\s+BSD"
    r"|BSD(?=[\s-]+Licen[cs]e|\s*(?:$|[^\w\s-]|\n|(?:and|or)\s)))",
    "BSD-2-Clause": r"(?:BSD[\s-]+(?:2|two)[\s-]+Clause|(?:2|two)[\s-]+Clause\s+BSD|(?:simplified|FreeBSD)\s+BSD)",
    "MPL-2.0": rf"(?:Mozilla\s+Public\s+Licen[cs]e|MPL){_VERSION}2(?:\.0)?",
    "ISC": r"ISC(?:\s+Licen[cs]e|(?=\s*(?:$|[^\w\s-]|\n|(?:and|or)\s)))",
    **{f"CC-{short}-{version}": _commons_name(short, parts, version) for short, parts in COMMONS.items() for version in COMMONS_VERSIONS},
    "CC0-1.0": r"(?:Creative\s+Commons\s+(?:Zero|CC0)|CC0)(?:[\s-]+v?1\.0)?(?:\s+Universal)?",
    "EPL-2.0": rf"(?:Eclipse\s+Public\s+Licen[cs]e|EPL){_VERSION}2(?:\.0)?",
    "BSL-1.0": rf"(?:Boost\s+Software\s+Licen[cs]e|BSL){_VERSION}1(?:\.0)?",
    "Unlicense": r"Unlicense",
}
_NAME = "(?:" + "|".join(f"({name})" for name in NAMES.values()) + r")(?:-only|-or-later|\+)?(?!\w|-\w|\.\d)" + _LICENSE
_SHORT_FORM = re.compile(
    (
        r"(?:SPDX-Licen[cs]e-Identifier\s*:|\blicen[cs]e\s*[:=]|\b(?:licen[cs]ed|released|distributed|published|available|provided|shared|covered|governed)"
        r"\s+(?:under|by))[\s\"'(\[]*(?:(?:the|an?|terms|conditions|and|of)\s+)*" + _NAME
    ).encode(),
    re.IGNORECASE,
)
_FURTHER_NAME = re.compile((r"[\s,)]*(?:\b(?:and|or)\b|/)[\s(]*(?:the\s+)?" + _NAME).encode(), re.IGNORECASE)

_LINK = re.compile(rb"creativecommons\.org/(?:licenses/([a-z-]+)/([0-9]\.[0-9])|publicdomain/zero/1\.0)", re.IGNORECASE)

RUN_WORDS = 3
WINDOW_RUNS = 3  # five words
BANDS = 4
CONTAINED = 0.8
_FACTORS = mix(np.arange(1, BANDS + 1, dtype=np.uint64)) | np.uint64(1)
_FILTER_BITS = 20

# Lower case for letters and digits, a space for other ASCII characters.
_PLAIN = np.array([ord(chr(b).lower()) if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(128)] + list(range(128, 256)), np.uint8)


def window_hashes(runs: np.ndarray, factor: np.uint64) -> np.ndarray:
    """The min-hash of the window that begins at each run, as far as windows fit."""
    hashed = runs * factor
    hashed ^= hashed >> np.uint64(32)
    lowest = hashed[: max(len(runs) - WINDOW_RUNS + 1, 0)].copy()
    for i in range(1, WINDOW_RUNS):
        np.minimum(lowest, hashed[i : i + len(lowest)], out=lowest)
    return lowest


class NoticeIndex:
    """The notices' runs, and their windows by band."""

    def __init__(self, notices: dict[str, tuple[str, ...]] = NOTICES):
        self.names, self.runs = [], []
        self.bands: list[dict[int, list[tuple[int, int]]]] = [{} for _ in range(BANDS)]
        self.filters = np.zeros((BANDS, 1 << _FILTER_BITS), bool)
        for name, texts in notices.items():
            for text in texts:
                data = _PLAIN[np.frombuffer(text.encode(), np.uint8)]
                words, offsets, _ = word_hashes(data, np.array([0, len(data)]))
                runs = shingle_hashes(words, offsets, RUN_WORDS)[0]
                for band, factor in enumerate(_FACTORS):
                    for place, value in enumerate(window_hashes(runs, factor).tolist()):
                        self.bands[band].setdefault(value, []).append((len(self.names), place))
                        self.filters[band, value & ((1 << _FILTER_BITS) - 1)] = True
                self.names.append(name)
                self.runs.append(runs)

    def find(self, data: np.ndarray, offsets: np.ndarray) -> list[tuple[int, str, int, int, float]]:
        """(text, notice name, first word, words, share of the notice's runs) of every notice in a batch of texts.

        Of notices that overlap, the one with most runs in the text is given, and of equals the one with the largest share.
        """
        words, bounds, begins = word_hashes(_PLAIN[data], offsets)
        found = self._short_forms(data, offsets, bounds, begins)
        runs, bounds = shingle_hashes(words, bounds, RUN_WORDS)
        places = set()
        for band, factor in enumerate(_FACTORS):
            hashes = window_hashes(runs, factor)
            for at in np.flatnonzero(self.filters[band][(hashes & np.uint64((1 << _FILTER_BITS) - 1)).astype(np.int64)]).tolist():
                places.update((notice, at - place) for notice, place in self.bands[band].get(int(hashes[at]), ()))
        for notice, begin in sorted(places):
            wanted = self.runs[notice]
            text = int(np.searchsorted(bounds, max(begin + len(wanted) // 2, 0), side="right")) - 1
            if text >= len(offsets) - 1:
                continue
            # Some words more on either side, for words that were added or left out.
            spare = RUN_WORDS + len(wanted) // 10
            low, high = max(begin - spare, bounds[text]), min(begin + len(wanted) + spare, bounds[text + 1])
            there = np.isin(wanted, runs[low:high])
            share = float(there.mean())
            if share >= CONTAINED:
                known = int(there.argmax())
                first = low + int(np.flatnonzero(runs[low:high] == wanted[known])[0]) - known
                found.append((text, self.names[notice], max(int(first - bounds[text]), 0), len(wanted) + RUN_WORDS - 1, share))
        kept: dict[int, list[tuple]] = {}
        for one in sorted(found, key=lambda f: (f[0], -round(f[4] * (f[3] - RUN_WORDS + 1)), -f[4], -f[3], f[2])):
            others = kept.setdefault(one[0], [])
            if all(one[2] + one[3] <= o[2] or o[2] + o[3] <= one[2] for o in others):
                others.append(one)
        return [one for others in kept.values() for one in sorted(others, key=lambda f: f[2])]

    def _short_forms(self, data: np.ndarray, offsets: np.ndarray, bounds: np.ndarray, begins: np.ndarray) -> list[tuple[int, str, int, int, float]]:
        """Notices of a few words and links; each licence of "MIT or Apache-2.0" counts."""
        blob, names, found, wanted = data.tobytes(), list(NAMES), [], set(self.names)
        for text, (low, high) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
            for one in _SHORT_FORM.finditer(blob, low, high):
                while one:
                    first, end = np.searchsorted(begins, [one.start(), one.end()]).tolist()
                    if (name := names[one.lastindex - 1]) in wanted:
                        found.append((text, name, first - int(bounds[text]), end - first, 1.0))
                    one = _FURTHER_NAME.match(blob, one.end(), high)
            for one in _LINK.finditer(blob, low, high):
                name = f"CC-{one[1].decode().upper()}-{one[2].decode()}" if one[1] else "CC0-1.0"
                if name in wanted:
                    first, end = np.searchsorted(begins, one.span()).tolist()
                    found.append((text, name, first - int(bounds[text]), end - first, 1.0))
        return found


def license_notices(docs: DataFrame, notices: dict[str, tuple[str, ...]] = NOTICES) -> DataFrame:
    """(doc_id, license, first_word, n_words, containment) for each notice in each whole text of ``docs``.

    Null, empty and notice-free texts give no rows; repeated rows are each
    answered; other columns are ignored.
    """
    schema = "doc_id long, license string, first_word long, n_words long, containment double"

    def run(batches):
        index = NoticeIndex(notices)
        for batch in text_slices(batches, "text"):
            found = index.find(*flat_utf8(batch.column("text")))
            text, *rest = zip(*found, strict=True) if found else [()] * 5
            columns = [batch.column("doc_id").take(pa.array(text, pa.int64()))]
            kinds = (pa.string(), pa.int64(), pa.int64(), pa.float64())
            columns += [pa.array(c, k) for c, k in zip(rest, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "license", "first_word", "n_words", "containment"])

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in every document."""
    return license_notices(read_table(spark, folder, "documents"))
