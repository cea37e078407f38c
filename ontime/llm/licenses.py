"""Find licence notices wherever they stand in a text, and name their families.

A logistic regression on sparse word n-grams gives every window of some twenty
words a probability for each kin of families, as a text may name several. It is trained
on variations of the notices below and on windows of the corpus, and its
probabilities are calibrated on windows that it did not learn from. A prediction
counts once consecutive words there also have most words of one of its family's
notices. A notice may run over line breaks, but not over a blank line.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ontime.llm.words import mix, split_words, text_slices, word_hashes



def _granted(name: str) -> list[str]:
    """Wordings that grant a licence by a name that alone may mean something else."""
    verbs = ["licensed", "released", "distributed", "available", "published"]
    return [f"{verb} under {article}{name}" for verb in verbs for article in ("", "the ")]


#: Wordings by which texts state each licence: names, short forms, identifiers and standard headers.
#: All are lower case without punctuation, as texts are when they are compared.
NOTICES = {
    "apache": [
        "apache license", "apache license version 2 0", "apache software license", "apache 2 0", "apache v2", "apache 2 license",
        "license identifier apache", "licensed mit or apache", "licensed apache or mit", *_granted("apache"),
    ],
    "bsd": [
        "bsd license", "bsd licensed", "bsd style license", "bsd 3 clause", "bsd 2 clause", "3 clause bsd license", *_granted("bsd"),
        "license identifier bsd", "redistribution and use in source and binary forms",
        "redistributions of source code must retain the above copyright notice",
    ],
    "cc-by": [
        "cc by 4", "cc by 3", "cc by 2", "cc by license", "creative commons attribution",
        "licenses by 4", "licenses by 3", "licenses by 2",
    ],
    "cc-by-nc": ["cc by nc", "creative commons attribution noncommercial", "creative commons attribution non commercial", "licenses by nc"],
    "cc-by-nc-nd": [
        "cc by nc nd", "creative commons attribution noncommercial noderivatives", "creative commons attribution noncommercial noderivs",
        "creative commons attribution non commercial no derivatives", "licenses by nc nd",
    ],
    "cc-by-nc-sa": [
        "cc by nc sa", "creative commons attribution noncommercial sharealike",
        "creative commons attribution non commercial share alike", "licenses by nc sa",
    ],
    "cc-by-nd": [
        "cc by nd", "creative commons attribution noderivatives", "creative commons attribution noderivs",
        "creative commons attribution no derivatives", "licenses by nd",
    ],
    "cc-by-sa": ["cc by sa", "creative commons attribution sharealike", "creative commons attribution share alike", "licenses by sa"],
    "agpl": ["affero general public license", "gnu affero general public license", "agpl", "agplv3", "gnu agpl"],
    "gpl": [
        "gnu general public license", "general public license", "gnu public license", "gnu gpl", "gpl license", "gpl licensed", "gplv2",
        "gplv3", "gpl v2", "gpl v3", "gpl 2", "gpl 3", "gpl version 2", "gpl version 3", "under the gpl", "license identifier gpl",
    ],
    "lgpl": [
        "lesser general public license", "gnu lesser general public license", "library general public license",
        "gnu library general public license", "lgpl", "lgplv2", "lgplv3", "gnu lgpl",
    ],
    "mit": [
        "mit license", "mit licensed", "mit style license", "expat license", "licenses mit", "license identifier mit",
        "mit or apache 2", "mit and apache 2", "mit apache 2", "2 0 or mit", "2 0 and mit", "licensed mit or apache",
        "licensed apache or mit", "mit or gpl", "gpl or mit", *_granted("mit"),
        "software is provided as is without warranty of any kind express or implied",
        "permission is hereby granted free of charge to any person obtaining a copy",
    ],
    "mpl": [
        "mozilla public license", "mozilla public license version 2 0", "mpl 2 0", "mpl 1 1", "mpl license", "under the mpl", "mozilla org mpl",
        "license identifier mpl",
    ],
    "isc": [
        "isc license", "isc licensed", "license identifier isc", *_granted("isc"),
        "permission to use copy modify and distribute this software for any purpose",
    ],
    "cc0": ["cc0", "cc0 1 0", "creative commons zero", "publicdomain zero 1"],
    "unlicense": [
        "the unlicense", "license identifier unlicense", "unlicense org",
        "this is free and unencumbered software released into the public domain",
    ],
    "epl": ["eclipse public license", "epl 1 0", "epl 2 0", "license identifier epl"],
    "boost": ["boost software license", "bsl 1 0", "license identifier bsl"],
    "artistic": ["artistic license 2 0", "perl artistic license", "license identifier artistic", "under the artistic license"],
}
FAMILIES = list(NOTICES)
#: Families whose names contain one another's are kin. The regression learns kins, and the notices tell their
#: families apart: of those that overlap, the one with most words counts.
_KINS, _KIN = np.unique(["cc" if f.startswith("cc-") else "gpl" if f.endswith("gpl") else f for f in FAMILIES], return_inverse=True)
_OPENINGS = ["", "", "licensed under", "licensed under the", "released under the", "this work is licensed under the",
             "distributed under the terms of the", "this file is covered by the", "spdx license identifier", "see the"]
_PLAIN = ["license", "the license", "licensed driver", "a driver with a license", "public license plate", "version 2 0", "released in version 3",
          "under the terms of the contract", "the general public", "apache helicopters", "students of mit", "creative work",
          "she studied under the mit professor", "students from mit and apache pilots met", "with artistic license", "a solar eclipse", ""]
BUCKETS = 1 << 16
WINDOW_WORDS = 20  # windows overlap by half

_VOCABULARY = sorted({w for notices in NOTICES.values() for n in notices for w in n.split()})
_LONGEST = max(len(n.split()) for notices in NOTICES.values() for n in notices) * 5 // 4


def _plain_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The runs of letters and digits of each text in lower case, and the offsets at which each text's begin."""
    clean = pc.replace_substring_regex(pc.ascii_lower(texts), r"[^\pL\pN]+", " ")
    return split_words(pc.replace_substring(clean, "licence", "license"))


def _grams(words: pa.Array, paragraph: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words, and pairs of words of one paragraph: (position of the last word, bucket)."""
    hashes = word_hashes(words)
    pair = np.flatnonzero(paragraph[1:] == paragraph[:-1]) + 1
    both = np.concatenate([mix(hashes), mix(hashes[pair - 1] * np.uint64(31) + hashes[pair])])
    return np.concatenate([np.arange(len(words)), pair]), (both % np.uint64(BUCKETS)).astype(np.int64)


def train_licenses(paragraphs: list[str], seed: int = 1, steps: int = 300) -> np.ndarray:
    """Weights of each n-gram bucket (and, in the last row, a constant) for every kin of families.

    ``paragraphs`` is a bounded sample of the corpus; windows with a notice's
    words in them are left out, and the rest teaches what is no notice.
    """
    rng = np.random.default_rng(seed)
    words, offsets = _plain_words(pa.array(paragraphs, pa.string()))
    owner = np.repeat(np.arange(len(paragraphs)), np.diff(offsets))
    noticed = np.zeros(len(paragraphs), bool)
    noticed[owner[find_notices(words, owner, 0.8)[0]]] = True
    listed = words.to_pylist()
    plain = [
        listed[a : min(a + WINDOW_WORDS, end)]
        for begin, end, skip in zip(offsets, offsets[1:], noticed) if not skip
        for a in range(begin, end, WINDOW_WORDS)
    ]
    texts, labels = [], []

    def add(notice: str, families: list[int]) -> None:
        around = plain[rng.integers(len(plain))] if plain else []
        room = max(0, WINDOW_WORDS - len(notice.split()))
        before = rng.integers(room + 1)
        for text in (notice.split(), around[:before] + notice.split() + around[before:room]):
            texts.append(text)
            labels.append(np.isin(np.arange(len(_KINS)), _KIN[families]))

    shared = lambda notice: [k for k, f in enumerate(FAMILIES) if notice in NOTICES[f]]
    every = [(n, shared(n)) for notices in NOTICES.values() for n in notices]
    for notice, families in every:
        # Few words leave few n-grams in a window, so that they need more examples.
        for opening in _OPENINGS * (1 + 16 // len(notice.split()) ** 2):
            add(f"{opening} {notice}", families)
            other, more = every[rng.integers(len(every))]
            add(f"{opening} {notice} {rng.choice(['or', 'and', 'or the', 'and the'])} {other}", families + more)
    plain = plain + [p.split() for p in _PLAIN] * 20
    texts, labels = texts + plain, np.concatenate([labels, np.zeros((len(plain), len(_KINS)), bool)]).astype(float)
    row = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    position, bucket = _grams(pa.array([w for t in texts for w in t], pa.string()), row)
    row = row[position]
    used, bucket = np.unique(bucket, return_inverse=True)
    size = np.maximum(np.sqrt(np.bincount(row, minlength=len(texts))), 1)
    weights = np.zeros((len(used) + 1, len(_KINS)))
    later = rng.permutation(len(texts)) % 5 == 0
    learnt = labels[~later]
    balance = np.where(labels == 1, 0.5 / np.maximum(learnt.sum(axis=0), 1), 0.5 / (1 - learnt).sum(axis=0)) * ~later[:, None]
    speed = np.zeros_like(weights)
    for _ in range(steps):
        error = (_probability(_sums(row, bucket, size, weights)) - labels) * balance
        grad = np.column_stack([np.bincount(bucket, (e / size)[row], minlength=len(used) + 1) for e in error.T])
        grad[-1] = error.sum(axis=0)
        speed = 0.9 * speed + grad + 1e-5 * weights
        weights -= 12.0 * speed
    # Calibration: the factor under which the held-out texts are likeliest.
    scores, right = _sums(row, bucket, size, weights)[later], labels[later]
    factors = np.geomspace(0.1, 10, 41)
    loss = [-np.log(np.abs(1 - right - _probability(f * scores)) + 1e-12).mean() for f in factors]
    out = np.zeros((BUCKETS + 1, len(_KINS)))
    out[np.append(used, BUCKETS)] = weights * factors[int(np.argmin(loss))]
    return out


def _sums(row: np.ndarray, bucket: np.ndarray, size: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return np.column_stack([np.bincount(row, w[bucket], minlength=len(size)) / size + w[-1] for w in weights.T])


def _probability(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))


def _window_odds(words: pa.Array, paragraph: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The half window in which each word is, and each half window's probabilities: the higher of its two windows'."""
    n, half = len(words), WINDOW_WORDS // 2
    first = np.flatnonzero(np.append(True, paragraph[1:] != paragraph[:-1]))
    starts = (np.arange(n) - np.repeat(first, np.diff(np.append(first, n)))) % half == 0
    block = np.cumsum(starts) - 1
    position, bucket = _grams(words, paragraph)
    row, count = block[position], int(block[-1]) + 1
    sums = np.column_stack([np.bincount(row, w[bucket], minlength=count) for w in weights.T])
    size = np.bincount(row, minlength=count)
    joined = np.diff(paragraph[starts]) == 0  # whether a half window and the next are in one paragraph
    sums[:-1] += sums[1:] * joined[:, None]
    size[:-1] += size[1:] * joined
    odds = _probability(sums / np.sqrt(size)[:, None] + weights[-1])
    return block, np.maximum(odds, np.concatenate([np.zeros((1, odds.shape[1])), odds[:-1] * joined[:, None]]))


def find_notices(words: pa.Array, paragraph: np.ndarray, match: float) -> tuple[np.ndarray, ...]:
    """Where consecutive words of a paragraph have at least the share ``match`` of a notice's words.

    Returns first word, last word, family and share of each place. A quarter
    more words than the notice has may stand there, in any order.
    """
    # Paragraphs are set apart, so that no place reaches into the next one.
    apart = np.arange(len(words)) + _LONGEST * np.cumsum(np.append(False, paragraph[1:] != paragraph[:-1]))[: len(words)]
    codes = np.full((int(apart[-1]) if len(apart) else 0) + _LONGEST + 1, len(_VOCABULARY))
    codes[apart] = pc.fill_null(pc.index_in(words, pa.array(_VOCABULARY)), len(_VOCABULARY)).to_numpy(zero_copy_only=False)
    known = np.flatnonzero(codes < len(_VOCABULARY))
    found = [np.zeros((0, 5))]
    for family, notices in enumerate(NOTICES.values()):
        for notice in notices:
            own = np.unique(np.searchsorted(_VOCABULARY, notice.split()))
            run = len(notice.split()) * 5 // 4
            begin = known[np.isin(codes[known], own)]
            around = codes[begin[:, None] + np.arange(run)]
            has = sum(((around == w).any(axis=1) for w in own), np.zeros(len(begin), np.int64))
            enough = has >= match * len(own) - 1e-9
            begin, has, inside = begin[enough], has[enough], np.isin(around[enough], own)
            last = begin + run - 1 - np.argmax(inside[:, ::-1], axis=1)
            found.append(np.column_stack([begin, last, np.full(len(begin), family), has / len(own), has]))
    found = np.concatenate(found)
    found = found[np.lexsort((-found[:, 3], -found[:, 4], found[:, 0]))]
    begin, last, family = found[:, :3].astype(np.int64).T
    beaten = np.zeros(len(found), bool)
    reach = int((np.searchsorted(begin, begin + _LONGEST) - np.arange(len(begin))).max(initial=0))
    for step in range(1, reach):
        a, b = slice(None, -step), slice(step, None)
        rival = (begin[b] <= last[a]) & (_KIN[family[a]] == _KIN[family[b]]) & (family[a] != family[b])
        more = found[a, 4] - found[b, 4] + 0.5 * np.sign(found[a, 3] - found[b, 3])
        beaten[a] |= rival & (more < 0)
        beaten[b] |= rival & (more > 0)
    back = np.searchsorted(apart, np.column_stack([begin, last])[~beaten])
    return back[:, 0], back[:, 1], family[~beaten], found[~beaten, 3]


def scan_licenses(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample: int = 4000, confidence: float = 0.5, match: float = 0.8,
    sample_chars: int = 400,
) -> DataFrame:
    """Every line of ``docs`` at which a licence notice begins, once per family.

    Returns ``id_col``, ``line`` from 0, ``family``, ``probability``,
    ``matched`` (the share of a notice's words that stand there) and
    ``paragraph``, the lines over which the notice runs. Learns what is not a
    licence from at most ``sample`` pieces of ``sample_chars`` characters, which
    a hash of id and place picks from all of the texts. NULL and empty texts
    give no rows.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    paragraphs = sorted(r["piece"] for r in _sampled_pieces(rows, sample, sample_chars).collect())
    weights = docs.sparkSession.sparkContext.broadcast(train_licenses(paragraphs).astype(np.float32))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                lists = pc.split_pattern(pc.fill_null(part.column("text"), ""), "\n")
                counts = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
                lines = lists.flatten()
                owner = np.repeat(np.arange(len(counts)), counts)
                place = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
                found = _notices_in_lines(lines, owner, weights.value, confidence, match)
                first, last = found["first"].to_numpy(), found["last"].to_numpy()
                texts = lines.take(pa.array(first)).to_pylist()
                for k in np.flatnonzero(last > first):
                    texts[k] = "\n".join(lines[int(first[k]) : int(last[k]) + 1].to_pylist())
                yield pa.record_batch(
                    [
                        part.column("id").take(pa.array(owner[first])),
                        pa.array(place[first], pa.int32()),
                        pa.array([FAMILIES[k] for k in found["family"]], pa.string()),
                        pa.array(found["probability"].to_numpy(np.float64)),
                        pa.array(found["matched"].to_numpy(np.float64)),
                        pa.array(texts, pa.string()),
                    ],
                    ["id", "line", "family", "probability", "matched", "paragraph"],
                )

    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, line int, family string, probability double, matched double, paragraph string"
    return rows.mapInArrow(scan, schema).withColumnRenamed("id", id_col)


def _sampled_pieces(rows: DataFrame, sample: int, chars: int) -> DataFrame:
    """At most ``sample`` of the pieces of ``chars`` characters into which all texts can be cut."""
    pieces = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{chars}}}"), F.lit(0))
    return rows.select("id", F.posexplode(pieces).alias("place", "piece")).orderBy(F.xxhash64("id", "place"), "piece").limit(sample)


def _notices_in_lines(lines: pa.Array, owner: np.ndarray, weights: np.ndarray, confidence: float, match: float) -> pd.DataFrame:
    """The first and last line of every notice in the lines of some texts; the best per first line and family."""
    words, offsets = _plain_words(lines)
    line = np.repeat(np.arange(len(lines)), np.diff(offsets))
    # A line without letters and digits ends a paragraph, as does the end of a text.
    paragraph = np.cumsum((np.diff(offsets) == 0) | np.append(True, owner[1:] != owner[:-1])[: len(lines)])[line]
    if not len(words):
        return pd.DataFrame({k: np.zeros(0, np.int64) for k in ("first", "last", "family", "probability", "matched")})
    block, odds = _window_odds(words, paragraph, weights)
    near = odds.max(axis=1) >= confidence
    for _ in range(-(-2 * _LONGEST // WINDOW_WORDS)):  # a notice may begin before the window and end after it
        near = near | np.append(near[1:], False) | np.append(False, near[:-1])
    at = np.flatnonzero(near[block])
    apart = np.cumsum(np.diff(at, prepend=-1) != 1) + paragraph[at]
    begin, end, family, share = find_notices(words.take(pa.array(at)), apart, match)
    begin, end = at[begin], at[end]
    probability = np.zeros(len(begin))
    for step in range(-(-2 * _LONGEST // WINDOW_WORDS) + 1):
        probability = np.maximum(probability, odds[np.minimum(block[begin] + step, block[end]), _KIN[family]])
    found = pd.DataFrame({"first": line[begin], "last": line[end], "family": family, "probability": probability, "matched": share})
    found = found[found["probability"] >= confidence].sort_values(["first", "family", "matched", "probability"], ascending=[True, True, False, False])
    return found.drop_duplicates(["first", "family"])
