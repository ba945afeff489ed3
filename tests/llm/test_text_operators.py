"""Personal data, token coding, near copies and shards against plain versions.

All texts, addresses, numbers and credentials here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import pytest
import xxhash

from quotelab.llm.bpe import encode_and_decode
from quotelab.llm.feistel_shards import permute, restore, shard_rows
from quotelab.llm.personal_data import find_personal_data, find_spans, passes_luhn
from quotelab.llm.simhash import near_duplicate_groups

SCHEMA = "doc_id long, text string, fingerprint string, shard int"

BASE = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def base_spans(text):
    out = []
    for order, (kind, pattern) in enumerate(BASE.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub(r"\D", "", m[0], flags=re.ASCII)
            good = {
                "email": True,
                "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else False,
                "card": 14 <= len(digits) <= 19 and passes_luhn(digits),
                "phone": 10 <= len(digits) <= 15,
            }[kind]
            if good:
                out.append((m.start(), order, kind, m.end()))
    return [(a, k, b) for a, _, k, b in sorted(out)]


def test_spans_match_the_patterns_on_random_text():
    rng = random.Random(5)
    pieces = ["a", "b@", "@", "c.d", ".", "1", "25", "256", "4111 1111 1111 1111", "-", " ", "+", "(", ")", "+1 (499) 555-6503", "é", "x@y.z", "%", "10.0.0.7", "٣"]
    for _ in range(20_000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randint(0, 14)))
        found = [s for s in find_spans(text) if s[1] in BASE]
        assert found == base_spans(text), text


def test_personal_data_of_odd_rows(spark):
    rows = [(1, None), (2, ""), (None, "mail a@b.cd"), (3, "a@b.cd " * 3000), (3, "a@b.cd " * 3000),
            (4, "IBAN: GB82 WEST 1234 5698 7654 32 and ftp://me:pass@host.example/x")]
    docs = spark.createDataFrame([(i, t, "old", 1) for i, t in rows], SCHEMA)
    found = find_personal_data(docs).collect()
    counts = sorted((r.doc_id or 0, len(r.spans)) for r in found)
    assert counts == [(0, 1), (1, 0), (2, 0), (3, 3000), (3, 3000), (4, 3)]
    kinds = {s.kind for r in found if r.doc_id == 4 for s in r.spans}
    assert kinds == {"iban", "login", "email"}


@pytest.mark.parametrize("number", [
    "ES91 2100 0418 4502 0005 1332", "ES9121000418450200051332", "AT61 1904 3002 3457 3201",
    "BE68 5390 0754 7034", "GB82 WEST 1234 5698 7654 32", "NO93 8601 1117 947",
])
@pytest.mark.parametrize("after", ["", " BIC CAIXESBB", " BIC", " X", " 2024", " AB 12 CD", ", BIC", " bic"])
def test_account_numbers_end_before_the_next_word(number, after):
    # account numbers from public format examples
    text = f"IBAN {number}{after}"
    assert (5, "iban", 5 + len(number)) in find_spans(text)


def test_tokens_match_the_tokenizers_library(spark):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    theirs = tokenizers.Tokenizer.from_file(path)
    theirs.no_truncation()
    theirs.no_padding()
    rng = random.Random(3)
    alphabet = ["the", "tion", " ", "  ", "\n", "'s", "'", "É", "Σ", "ß", "İ", "1", "23", "½", "中文", "🙂", "<|endoftext|>", "<|startoftext|>", " ", "​", "é", "!!", "%%%", "A", "zq", "\x00", "\x85", "﻿", "ﬁ", "ǅ", "ͅ"]
    texts = [None, "", "a" * 30_000, "x1" * 5000] + ["".join(rng.choice(alphabet) for _ in range(rng.randint(1, 25))) for _ in range(3000)]
    docs = spark.createDataFrame([(i, t, "old", 1) for i, t in enumerate(texts)], SCHEMA)
    for row in encode_and_decode(docs, path).collect():
        ids = theirs.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.token_ids == ids, repr(texts[row.doc_id])[:200]
        assert row.decoded == theirs.decode(ids, skip_special_tokens=False)


def plain_fingerprint(text, length=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    pieces = [" ".join(words[i : i + length]) for i in range(max(1, len(words) - length + 1))] if words else []
    bits = Counter()
    for p in pieces:
        h = xxhash.xxh64_intdigest(p.encode(), 42)
        bits.update(b for b in range(64) if h >> b & 1)
    value = sum(1 << b for b, n in bits.items() if 2 * n > len(pieces))
    return value


def test_near_copies_match_all_pairs(spark):
    rng = random.Random(9)
    words = ["w%d" % i for i in range(300)] + ["É", "ÀB", "Zz"]
    texts = [None, "", " \t", "one", "ONE", "a b c"]
    for _ in range(60):
        base = [rng.choice(words) for _ in range(rng.choice([5, 80, 400]))]
        texts.append(" ".join(base))
        for _ in range(rng.randint(0, 3)):
            edited = list(base)
            edited[rng.randrange(len(edited))] = rng.choice(words)
            texts.append("\n".join(edited))
    docs = [(i + 1, t) for i, t in enumerate(texts)] + [(3, texts[10]), (3, texts[10])]
    prints = [plain_fingerprint(t) for _, t in docs]
    group = list(range(len(docs)))
    for i in range(len(docs)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 4:
                a, b = group[i], group[j]
                group = [min(a, b) if g in (a, b) else g for g in group]
    smallest = {}
    for (doc_id, _), g in zip(docs, group):
        smallest[g] = min(doc_id, smallest.get(g, doc_id))
    expected = Counter((d, p, smallest[g]) for (d, _), p, g in zip(docs, prints, group))
    df = spark.createDataFrame([(i, t, "old", 1) for i, t in docs], SCHEMA)
    found = Counter((r.doc_id, r.fingerprint % 2**64, r.component_id) for r in near_duplicate_groups(df).collect())
    assert found == expected
    assert near_duplicate_groups(df.limit(0)).count() == 0


@pytest.mark.parametrize("total", [1, 2, 5, 1000, 4097])
def test_permutation_is_a_bijection(total):
    import numpy as np

    numbers = np.arange(total)
    placed = permute(numbers, total, 7)
    assert sorted(placed) == list(range(total))
    assert (restore(placed, total, 7) == numbers).all()


def test_shards_are_equal_gapless_and_reproducible(spark):
    rows = [(i, f"t{i}", "old", 9) for i in range(500)] + [(None, None, None, None)] * 3 + [(7, "same", "x", 1)] * 4000
    df = spark.createDataFrame(rows, SCHEMA)
    placed = shard_rows(df, 24).collect()
    again = shard_rows(df.repartition(7), 24).collect()
    assert Counter(placed) == Counter(again)
    slots = {}
    for r in placed:
        slots.setdefault(r.shard, []).append(r.slot)
    sizes = [len(s) for s in slots.values()]
    assert max(sizes) - min(sizes) <= 1 and sum(sizes) == len(rows)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert shard_rows(df.limit(0), 24).count() == 0
