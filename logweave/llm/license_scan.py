"""Licence notices in texts, by ordered signature rules.

Each licence has a row with its name, identifier and address; each row gives one rule for every
way to refer to a licence.  Further rules know the wording of common licence texts.  A rule runs only
on texts that hold what each of its matches must contain.  Where one detection contains another, the
rule of higher priority wins, then the longer detection.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.columns import LOWER, hash_text, slices, text_bytes, word_hashes

#: Phrases counted by their words, with the licence family each stands for.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Label, a part of every match of the name, pattern of the name, pattern of the identifier, pattern of the address.
LICENSES = [
    ("mit", "mit", r"mit", r"mit", r"opensource\.org/licenses?/mit"),
    ("mit-0", "mit", r"mit no attribution", r"mit-0", r"github\.com/aws/mit-0"),
    ("apache", "apache", r"apache(?: software)?", r"apache-\d\.\d", r"apache\.org/licenses"),
    ("lgpl", "general", r"(?:gnu )?(?:lesser|library) general public", r"lgpl-\d(?:\.\d)?(?:-only|-or-later)?", r"gnu\.org/licenses/lgpl"),
    ("agpl", "affero", r"(?:gnu )?affero general public", r"agpl-\d(?:\.\d)?(?:-only|-or-later)?", r"gnu\.org/licenses/agpl"),
    ("gpl", "general", r"(?:gnu )?general public", r"gpl-\d(?:\.\d)?(?:-only|-or-later)?", r"gnu\.org/licenses/(?:gpl|old-licenses/gpl)"),
    ("gfdl", "documentation", r"(?:gnu )?free documentation", r"gfdl-\d\.\d", r"gnu\.org/licenses/fdl"),
    ("bsd-3-clause", "bsd", r"(?:3[- ]clause|new|modified|revised) bsd", r"bsd-3-clause", r"opensource\.org/licenses?/bsd-3-clause"),
    ("bsd-2-clause", "bsd", r"(?:2[- ]clause|simplified|freebsd) bsd", r"bsd-2-clause", r"opensource\.org/licenses?/bsd-2-clause"),
    ("bsd-4-clause", "bsd", r"(?:4[- ]clause|original|old) bsd", r"bsd-4-clause", r"spdx\.org/licenses/bsd-4-clause"),
    ("0bsd", "bsd", r"(?:zero[- ]clause|0[- ]clause) bsd", r"0bsd", r"opensource\.org/licenses?/0bsd"),
    ("bsd", "bsd", r"bsd(?:[- ]style)?", r"bsd", r"opensource\.org/licenses?/bsd-license"),
    ("mpl", "mozilla", r"mozilla public", r"mpl-\d\.\d", r"mozilla\.org/(?:\w\w-\w\w/)?mpl"),
    ("epl", "eclipse", r"eclipse public", r"epl-\d\.\d", r"eclipse\.org/(?:org/documents/|legal/)epl"),
    ("edl", "eclipse", r"eclipse distribution", r"edl-\d\.\d", r"eclipse\.org/org/documents/edl"),
    ("cddl", "distribution", r"common development and distribution", r"cddl-\d\.\d", r"opensource\.org/licenses?/cddl"),
    ("cpl", "common", r"common public", r"cpl-\d\.\d", r"opensource\.org/licenses?/cpl"),
    ("eupl", "european", r"european union public", r"eupl-\d\.\d", r"joinup\.ec\.europa\.eu/\S*eupl"),
    ("isc", "isc", r"isc", r"isc", r"opensource\.org/licenses?/isc"),
    ("zlib", "zlib", r"zlib(?:/libpng)?", r"zlib", r"zlib\.net/zlib_license"),
    ("libpng", "libpng", r"libpng", r"libpng(?:-2\.0)?", r"libpng\.org/\S*license"),
    ("boost", "boost", r"boost software", r"bsl-1\.0", r"boost\.org/license"),
    ("artistic", "artistic", r"(?:clarified )?artistic", r"artistic-\d\.\d", r"perlfoundation\.org/artistic"),
    ("unlicense", "unlicense", r"(?:the )?unlicense", r"unlicense", r"unlicense\.org"),
    ("wtfpl", "want", r"do what the fuck you want to public", r"wtfpl", r"wtfpl\.net"),
    ("python", "python", r"python software foundation", r"(?:psf|python)-2\.0", r"python\.org/\S*license"),
    ("php", "php", r"php", r"php-3\.01?", r"php\.net/license"),
    ("ruby", "ruby", r"ruby", r"ruby", r"ruby-lang\.org/\S*license"),
    ("postgresql", "postgresql", r"postgresql", r"postgresql", r"postgresql\.org/about/licence"),
    ("openssl", "openssl", r"openssl", r"openssl", r"openssl\.org/source/license"),
    ("openldap", "openldap", r"openldap public", r"oldap-\d\.\d", r"openldap\.org/\S*license"),
    ("ofl", "font", r"(?:sil )?open font", r"ofl-1\.1", r"scripts\.sil\.org/ofl"),
    ("w3c", "w3c", r"w3c software(?: notice and)?", r"w3c", r"w3\.org/consortium/legal"),
    ("ms-pl", "microsoft", r"microsoft public", r"ms-pl", r"opensource\.org/licenses?/ms-pl"),
    ("ms-rl", "microsoft", r"microsoft reciprocal", r"ms-rl", r"opensource\.org/licenses?/ms-rl"),
    ("osl", "open", r"open software", r"osl-\d\.\d", r"opensource\.org/licenses?/osl"),
    ("afl", "academic", r"academic free", r"afl-\d\.\d", r"opensource\.org/licenses?/afl"),
    ("odbl", "database", r"open (?:data commons open )?database", r"odbl-1\.0", r"opendatacommons\.org/licenses/odbl"),
    ("odc-by", "attribution", r"open data commons attribution", r"odc-by-1\.0", r"opendatacommons\.org/licenses/by"),
    ("cc0", "cc0", r"cc0(?: 1\.0)?(?: universal)?", r"cc0-1\.0", r"creativecommons\.org/publicdomain/zero"),
    ("cc-by-nc-nd", "by-nc-nd", r"cc[- ]by-nc-nd", r"cc-by-nc-nd-\d\.\d", r"creativecommons\.org/licenses/by-nc-nd"),
    ("cc-by-nc-sa", "by-nc-sa", r"cc[- ]by-nc-sa", r"cc-by-nc-sa-\d\.\d", r"creativecommons\.org/licenses/by-nc-sa"),
    ("cc-by-nc", "by-nc", r"cc[- ]by-nc", r"cc-by-nc-\d\.\d", r"creativecommons\.org/licenses/by-nc/"),
    ("cc-by-nd", "by-nd", r"cc[- ]by-nd", r"cc-by-nd-\d\.\d", r"creativecommons\.org/licenses/by-nd/"),
    ("cc-by-sa", "by-sa", r"cc[- ]by-sa", r"cc-by-sa-\d\.\d", r"creativecommons\.org/licenses/by-sa"),
    ("cc-by", "cc", r"cc[- ]by", r"cc-by-\d\.\d", r"creativecommons\.org/licenses/by/"),
    ("cc", "creative", r"creative commons(?: [a-z-]+){0,4}", r"cc", r"creativecommons\.org"),
]

_VERSION = r"(?:(?:,? ?\(?(?:version|v\.?) ?| )(?P<version>\d(?:\.\d)?)\b)?"
_LICENSE = r"(?:public )?licen[cs]e"
_GRANT = r"(?:licen[cs]ed|released|distributed|available|published)(?: to you)? under "
#: Wording that only a licence's own text has.
WORDING = [
    ("mit", r"permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("apache-2.0", r"apache license version 2\.0, january 2004"),
    ("bsd", r"redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("bsd-3-clause", r"neither the name of [^.]{1,200}? may be used to endorse or promote products derived"),
    ("bsd-4-clause", r"all advertising materials mentioning features or use of this software must display"),
    ("isc", r"permission to use, copy, modify, and(?:/or)? distribute this software for any purpose with or without fee"),
    ("zlib", r"altered source versions must be plainly marked as such, and must not be misrepresented"),
    ("boost", r"boost software license - version 1\.0"),
    ("unlicense", r"this is free and unencumbered software released into the public domain"),
    ("gpl", r"everyone is permitted to copy and distribute verbatim copies of this license document"),
    ("mpl-2.0", r"this source code form is subject to the terms of the mozilla public license"),
    ("wtfpl", r"you just do what the fuck you want to"),
]
WORDING_PRIORITY = 98

_SPDX = r"spdx-license-identifier:[^\n]*"
#: Priority of each way to refer to a licence, a pattern and a part that every match contains, and the whole pattern.
#: An identifier counts anywhere in the expression of an SPDX line.
FORMS = [
    (95, _SPDX, "", r"(?<![\w.-]){id}(?![\w-])"),
    (90, _GRANT, "{keyword}", _GRANT + r"(?:the )?(?:terms of )?(?:the )?{name}(?: {license})?{version}"),
    (80, r"licen[cs]e ?[:=]", "", r"(?<![\w.-])licen[cs]e ?[:=] ?[\"']?{id}(?![\w-])"),
    (75, r"", "{host}", r"{address}[\w./-]*"),
    (60, r"licen[cs]e", "{keyword}", r"(?<![\w-]){name} {license}{version}"),
]


class Rule(NamedTuple):
    label: str
    priority: int
    lead: re.Pattern[str]
    part: str
    pattern: re.Pattern[str]


def _compiled(pattern: str) -> re.Pattern[str]:
    return re.compile(pattern.replace(" ", r"\s"))


def _flowing(wording: str) -> re.Pattern[str]:
    """A wording with any run of white space and comment signs between its words."""
    return re.compile(wording.replace(" ", r"[\s*#/;]+"))


def rules() -> list[Rule]:
    """One rule for each licence and form, by priority, then in the order of the table."""
    out = []
    for label, keyword, name, identifier, address in LICENSES:
        host = re.match(r"(?:[a-z0-9-]|\\\.)+", address)[0].replace("\\", "")
        for priority, lead, part, form in FORMS:
            text = form.format(id=f"(?:{identifier})", name=f"(?:{name})", address=address, license=_LICENSE, version=_VERSION)
            out.append(Rule(label, priority, _compiled(lead), part.format(keyword=keyword, host=host), _compiled(text)))
    for label, text in WORDING:
        # The longest plain word of a wording stands in each of its matches.
        out.append(Rule(label, WORDING_PRIORITY, re.compile(""), max(re.findall(r"(?<![\\\w])[a-z]+(?![\w?*{)])", text), key=len), _flowing(text)))
    return sorted(out, key=lambda r: -r.priority)


def resolve(found: list[tuple[int, int, int, str]]) -> list[tuple[int, int, int, str]]:
    """Suppress detections (start, end, priority, label) that contain, or lie in, one of higher priority or a longer one of the same.

    Detections that merely overlap both stay; of equal ones the first given stays.
    """
    kept: list[tuple[int, int, int, str]] = []
    for _, level in groupby(sorted(found, key=lambda x: (-x[2], x[0], -x[1])), lambda x: x[2]):
        kept.sort()
        starts = [k[0] for k in kept]
        furthest = [0, *accumulate((k[1] for k in kept), max)]
        nearest = [*accumulate((k[1] for k in reversed(kept)), min)][::-1]
        reach = 0
        for start, end, priority, label in level:
            inside = furthest[bisect_right(starts, start)] >= end
            around = (after := bisect_left(starts, start)) < len(starts) and nearest[after] <= end
            if not inside and not around and reach < end:
                kept.append((start, end, priority, label))
                reach = end
    return sorted(kept)


class Scanner:
    """Finds phrases by their words, then runs the rules that can match a text."""

    def __init__(self) -> None:
        self.forms = [(lead, list(found)) for lead, found in groupby(rules(), lambda r: r.lead)]
        self.phrases = [([np.uint64(hash_text(w)) for w in phrase.split()], label) for phrase, label in PHRASES.items()]

    def places(self, words: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Words at which a phrase begins and its label's number, in order; phrases don't run over a text's end."""
        starts, labels = [], []
        for number, (phrase, _) in enumerate(self.phrases):
            here = np.flatnonzero(words == phrase[-1]) - len(phrase) + 1
            here = here[here >= 0]
            for k, word in enumerate(phrase[:-1]):
                here = here[words[here + k] == word]
            here = here[np.searchsorted(at, here, "right") == np.searchsorted(at, here + len(phrase) - 1, "right")]
            starts.append(here)
            labels.append(np.full(len(here), number))
        starts, labels = np.concatenate(starts), np.concatenate(labels)
        order = np.argsort(starts, kind="stable")
        return starts[order], labels[order]

    def detect(self, text: str) -> list[tuple[int, int, int, str]]:
        """Resolved detections in a lower-case text: start, end, priority, label with its version."""
        found = []
        for lead, form in self.forms:
            if not lead.search(text):
                continue
            spans = [m.span() for m in lead.finditer(text)] if lead.pattern == _SPDX else [(0, len(text))]
            for rule in form:
                if rule.part in text:
                    for m in (m for span in spans for m in rule.pattern.finditer(text, *span)):
                        version = m.groupdict().get("version")
                        found.append((m.start(), m.end(), rule.priority, f"{rule.label}-{version}" if version else rule.label))
        return resolve(found)


def scan_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For every row: ``key, n_words, n_base, first_word, last_word, base_labels, labels, score, detections``.

    ``n_base`` counts the places of the phrases; ``first_word`` and ``last_word`` are their least
    and greatest word numbers, null if there is none.  ``detections`` has label, start, end
    (characters) and score of each notice found by the rules; ``score`` is the greatest of them,
    and 0.5 at least where a phrase was found.  Null and empty texts have no words and no labels.
    """
    scanner = Scanner()
    kind = docs.schema[key].dataType.simpleString()
    span = pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "t"):
                data, offsets = text_bytes(part.column("t"))
                words, at = word_hashes(data, offsets)
                starts, labels = scanner.places(words, at)
                cuts = np.searchsorted(starts, at).tolist()
                out: list[tuple] = []
                for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
                    base = sorted({scanner.phrases[n][1] for n in labels[a:b]})
                    found = scanner.detect(LOWER[data[offsets[i]:offsets[i + 1]]].tobytes().decode("utf-8", "replace"))
                    ends = (int(starts[a] - at[i]), int(starts[b - 1] - at[i])) if b > a else (None, None)
                    score = max([p / 100 for _, _, p, _ in found] + [0.5] * (b > a), default=0.0)
                    out.append((int(b - a), *ends, ",".join(base), ",".join(sorted({*base, *(x[3] for x in found)})), score,
                                [{"label": x, "start": s, "end": e, "score": p / 100} for s, e, p, x in found]))
                kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.float64(), pa.list_(span)]
                columns = [pa.array(x, k) for x, k in zip(zip(*out, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays([part.column("k"), pa.array(np.diff(at)), *columns],
                                                 [key, "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "detections"])

    return docs.select(F.col(key).alias("k"), F.col(text).alias("t")).mapInArrow(
        scan, f"`{key}` {kind}, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, "
              "detections array<struct<label:string,start:long,end:long,score:double>>")
