import collections
import hashlib
import re
import zlib

from courtline.llm.exact_dedup import drop_exact_duplicates, duplicate_report
from courtline.llm.license_scan import NOTICES, PHRASES, find_spans, scan_licenses
from courtline.llm.sharding import assign_shards, place_points
from tests.llm.helpers import documents

# Texts made up for the tests.
TEXTS = ["One text", "one TEXT", "ÉCOLE", "école", "École", None, "", "x" * 50_000, "x" * 50_000, "alone", "one text"]
ROWS = [*enumerate(TEXTS), (None, "one text"), (3, "école"), (3, "école"), (None, None)]


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_duplicate_report_matches_a_plain_grouping(spark):
    groups = collections.defaultdict(list)
    for i, t in ROWS:
        groups[lowered(t)].append(i)
    expected = collections.Counter()
    for i, t in ROWS:
        ids = groups[lowered(t)]
        expected[(i, max(ids, key=lambda x: -1 if x is None else x), len(ids),
                  hashlib.sha256(lowered(t).encode()).hexdigest())] += 1
    got = duplicate_report(documents(spark, ROWS)).collect()
    assert collections.Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == expected
    kept = [r for r in got if r.kept]
    assert len(kept) == len(groups) == len({r.text_sha256 for r in kept})
    assert all(r.doc_id == r.keep_id for r in kept)


def test_drop_exact_duplicates_keeps_one_row_and_all_columns(spark):
    docs = documents(spark, ROWS)
    kept = drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert collections.Counter(lowered(r.text) for r in kept.collect()) == {t: 1 for t in {lowered(t) for _, t in ROWS}}
    assert drop_exact_duplicates(docs.limit(0)).count() == 0
    assert duplicate_report(docs.limit(0)).count() == 0


def test_shards_are_even_and_slots_gapless(spark):
    rows = [(i, f"text {i % 40}") for i in range(500)] + ROWS
    got = assign_shards(documents(spark, rows), shards=7, virtual_nodes=16).collect()
    expected = collections.Counter((i, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t in rows)
    assert collections.Counter((r.doc_id, r.size, r.text_crc32) for r in got) == expected
    slots = collections.defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert set(slots) == set(range(7)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert assign_shards(documents(spark, rows).limit(0)).count() == 0


def test_overflow_continues_clockwise():
    runs = list(place_points({0: 6, 2: 0, 3: 1}, [0, 1, 1, 2], 3))
    # Capacities are 3, 2 and 2: the first shard keeps three rows, two go on to the second and one to the third.
    assert sorted(runs) == [(0, 0, 2, 0, 0), (0, 3, 4, 1, 0), (0, 5, 5, 2, 1), (3, 0, 0, 2, 0)]


def license_reference(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))
    hits = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words))
            if words[i : i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in hits]
    return len(words), len(hits), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in hits}))


def test_license_phrases_match_a_word_by_word_search(spark):
    rows = [*ROWS, (50, "Under the GNU General Public License, or: Apache-License; CC-BY 4.0 and cc by cc by!"),
            (51, "gnu general public licence. general public license"), (52, "MIT Licensé mit license" * 3),
            (53, "word " * 30_000 + "the MIT\nLicense"), (54, "mit license"), (54, "mit license")]
    got = scan_licenses(documents(spark, rows)).collect()
    fields = [(r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in got]
    assert collections.Counter(fields) == collections.Counter((i, *license_reference(t)) for i, t in rows)
    assert scan_licenses(documents(spark, rows).limit(0)).count() == 0


def test_changed_notices_are_found_on_neighbouring_diagonals(spark):
    bsd = next(n for n, label in NOTICES.items() if label == "bsd").split()
    changed = " ".join(["start", *bsd[:9], "extra", *bsd[9:15], *bsd[16:], "end"])
    halves = " ".join([*bsd[:6], *["filler"] * 80, *bsd[6:]])
    got = {r.doc_id: r for r in scan_licenses(documents(spark, [(1, changed), (2, halves[:200]), (3, "plain")])).collect()}
    assert (got[1].labels, got[1].base_labels, got[1].n_base) == ("bsd", "", 0) and 0.7 <= got[1].score < 1
    assert got[2].labels == got[3].labels == "" and got[3].score == 0


def test_a_notice_among_stray_matches_is_found(spark):
    mpl = next(n for n, label in NOTICES.items() if label == "mpl")
    # The notice's first two words over and over, so that a chain of neighbouring diagonals leads far away from it.
    stray = " ".join([*mpl.split()[:2], "x"] * 40)
    rows = [(1, f"{stray} {mpl} {stray}"), (2, stray), (3, f"{mpl} {mpl} some words {mpl}")]
    docs = documents(spark, rows)
    assert {r.doc_id: (r.labels, r.score) for r in scan_licenses(docs).collect() if r.labels} == {1: ("mpl", 1.0), 3: ("mpl", 1.0)}
    length = len(mpl.split())
    spans = sorted((r.first_word, r.last_word) for r in find_spans(docs.where("doc_id = 3")).collect())
    assert spans == [(i, i + length - 1) for i in (0, length, 2 * length + 2)]
