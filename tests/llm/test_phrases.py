"""Collocations, SimHash groups and fill-in-the-middle texts against plain Python."""

import hashlib
import random
import re
from collections import Counter

import pytest
import xxhash

from ordervet.llm.collocations import collocations
from ordervet.llm.fill_in_middle import fill_in_middle, restored
from ordervet.llm.simhash import simhash_duplicates, similar_fingerprints

SCHEMA = "doc_id long, text string, lang string, n long, key string, rank int"


def documents(spark, texts, langs=("en", "de", None)):
    """Documents with columns whose names the operators use themselves."""
    rows = [(i, t, langs[i % len(langs)], -1, "x", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def made_up_texts(seed, n, longest=60):
    pick = random.Random(seed)
    words = ["ab", "Été", "c", "dd", "e f", "New York", "far away", "x\ty", "one, two", "end.\nnext", "", " ", "ab ab"]
    return [" ".join(pick.choices(words, k=pick.randint(0, longest))) for _ in range(n)] + [None, "", " \t ", "...", "ab"]


def brute_collocations(texts, langs, least, most):
    counts, out = Counter(), []
    for i, text in enumerate(texts):
        lang = langs[i % len(langs)] or "und"
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", low):
            words = re.findall("[^ \t]+", piece)
            counts[lang, ()] += len(words)
            counts.update((lang, tuple(words[i:i + n])) for n in range(1, 5) for i in range(len(words) - n + 1))
    found = {k: a for k, a in counts.items() if len(k[1]) > 1 and a >= least}
    for (lang, words), a in found.items():
        if any(len(w) > len(words) and x == lang and 100 * b >= 80 * a
               and any(w[i:i + len(words)] == words for i in range(len(w))) for (x, w), b in found.items()):
            continue
        cuts = [(2_000_000 * a // (counts[lang, words[:k]] + counts[lang, words[k:]]), k) for k in range(1, len(words))]
        score, k = min(cuts)
        out.append((lang, -score, -a, " ".join(words).encode(), counts[lang, words[:k]], counts[lang, words[k:]], counts[lang, ()]))
    rows = []
    for lang in {x[0] for x in out}:
        for rank, (_, score, a, phrase, l, r, n) in enumerate(sorted(x for x in out if x[0] == lang)[:most], 1):
            rows.append((lang, rank, phrase.decode(), -a, l, r, n, -score))
    return sorted(rows)


@pytest.mark.parametrize("bits", [64, 7])
def test_collocations_equal_brute_force(spark, bits):
    """Also with fingerprints so short that most phrases share one."""
    langs, texts = ("en", "de", None), made_up_texts(1, 120)
    got = collocations(documents(spark, texts, langs), least_count=10, most=25, fingerprint_bits=bits).collect()
    want = brute_collocations(texts, langs, 10, 25)
    assert len(want) > 50 and sorted(map(tuple, got)) == want


def brute_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints, distance):
    """The smallest index that each fingerprint reaches, by comparing all pairs."""
    group = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j in range(i):
            if group[i] != group[j] and (a ^ prints[j]).bit_count() <= distance:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


def test_simhash_groups_equal_brute_force(spark):
    pick = random.Random(2)
    words = ["".join(pick.choices("abcdeéin", k=5)) for _ in range(300)]
    texts = [" ".join(pick.choices(words, k=pick.randint(1, 200))) for _ in range(60)]
    texts += [" ".join(w if pick.random() > 0.01 else "other" for w in t.split()) for t in texts * 3]
    texts += [None, "", " \n ", "One", "one", "a  b\tc d", "word " * 3000]
    prints = [brute_fingerprint(t) for t in texts]
    want = groups(prints, 4)
    got = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in simhash_duplicates(documents(spark, texts)).collect()}
    assert got == {i: (p, g) for i, (p, g) in enumerate(zip(prints, want))}
    assert 20 < len(set(want)) < len(texts) - 20


@pytest.mark.parametrize("crowd, distance", [(1000, 4), (3, 4), (1000, 2), (0, 6)])
def test_chains_lose_no_link(spark, crowd, distance):
    """Clouds of fingerprints round a few centres, with and without crowded keys."""
    pick = random.Random(3)
    centres = [pick.getrandbits(64) for _ in range(12)]
    prints = sorted({c ^ sum(1 << b for b in pick.sample(range(64), pick.randint(0, 5))) for c in centres for _ in range(8)})
    signed = [p - 2**64 * (p >= 2**63) for p in prints]
    links = similar_fingerprints(spark.createDataFrame([(p,) for p in signed], "fingerprint long"), distance, crowd).collect()
    assert all(((x ^ y) % 2**64).bit_count() <= distance for x, y in links)
    group = {p: p for p in signed}
    for x, y in links:
        old, new = group[x], group[y]
        group = {p: new if g == old else g for p, g in group.items()}
    brute = groups(prints, distance)
    assert len(set(zip(brute, group.values()))) == len(set(brute)) == len(set(group.values()))


def test_rows_without_ids_and_repeated_rows_have_groups(spark):
    rows = [(None, "a b c d e"), (3, "a b c d e"), (3, "a b c d e"), (2, "a b c d e"), (2, "quite another text here now")]
    got = simhash_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [(0, 0), (2, 2), (2, 2), (3, 2), (3, 2)]


def test_fill_in_middle_restores_texts(spark):
    pick = random.Random(4)
    texts = ["".join(pick.choices(["word", "é", " ", "\n", "<", "P>", "S", "🙂", "1"], k=pick.randint(0, 40))) for _ in range(400)]
    texts += [None, "", "a <P> b", "x", "long " * 50_000]
    df = fill_in_middle(documents(spark, texts))
    got = {r.doc_id: r for r in df.select("*", restored(df.output, df.form).alias("back")).collect()}
    forms = Counter(r.form for r in got.values())
    assert len(got) == len(texts) and forms["psm"] > forms["spm"] > 30
    for i, text in enumerate(texts):
        row, text = got[i], text or ""
        units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
        draw = hashlib.sha256(f"1:{i}".encode()).hexdigest()
        h = [int(draw[k:k + 8], 16) for k in (0, 8, 16, 24)]
        a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
        plain = not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90
        p, m, s = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
        want = (("plain", text) if plain else ("spm", f"<S>{s}<P>{p}<M>{m}") if h[3] % 100 < 20
                else ("psm", f"<P>{p}<S>{s}<M>{m}"))
        assert (row.n, row.form, row.output, row.back) == (len(units), *want, text)
        assert (row.prefix_chars, row.middle_chars) == ((None, None) if plain else (len(p), len(m)))


def test_phrase_operators_accept_empty_tables(spark):
    docs = documents(spark, [None]).where("false")
    for result in (collocations(docs), simhash_duplicates(docs), fill_in_middle(docs)):
        assert result.count() == 0
