"""Repairs of conversations against a search through all edits, on turns made up for the tests."""

import hashlib
import random
import re
from itertools import product

from tablekit.llm.conversation_repair import KINDS, cheapest_edits, conversation_hashes, repair_conversations

SOUND = re.compile(r"(s?(ua)+)?")


def search(turns):
    """The cheapest edits of (initial, has to go, truncated), then the first by letter: by trying all."""
    best = None
    options = []
    for initial, has_to_go, truncated in turns:
        inserts = ["", "u", "a", "ua", "au"]
        takes = [("D", "", 3)]
        if not has_to_go:
            takes += [("K", initial, truncated), ("R", "u", 2 + truncated), ("R", "a", 2 + truncated)]
        options.append([("I" * len(i) + letter, i + role, 2 * len(i) + cost) for i in inserts for letter, role, cost in takes])
    options.append([("I" * len(i), i, 2 * len(i)) for i in ("", "u", "a", "ua", "au")])
    for ways in product(*options):
        if SOUND.fullmatch("".join(way[1] for way in ways)):
            found = (sum(way[2] for way in ways), "".join(way[0] for way in ways))
            best = min(best or found, found)
    return best


def test_cheapest_edits():
    draw = random.Random(3)
    turns = [(None, True, False) if kind is None else (kind[0], False, kind[1]) for kind in KINDS]
    for length in (0, 1, 2):
        for kinds in product(range(len(KINDS)), repeat=length):
            assert cheapest_edits(bytes(kinds)) == search([turns[kind] for kind in kinds])
    for _ in range(25):
        kinds = draw.choices(range(len(KINDS)), k=4)
        assert cheapest_edits(bytes(kinds)) == search([turns[kind] for kind in kinds])


def plain_edits(kinds):
    """The same by a table of costs and letters for each turn and state, for longer conversations."""
    after = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("a", "u"): "u", ("u", "a"): "a"}
    made = {"": "u", "s": "u", "u": "a", "a": "u"}
    best = {"": (0, ""), "s": (4, "II"), "u": (2, "I"), "a": (0, "")}
    for kind in reversed(kinds):
        ahead = {}
        for state in best:
            ways = [(3, "D", state)]
            if KINDS[kind]:
                initial, cut = KINDS[kind]
                ways.append((2 + cut, "R", made[state]))
                if (state, initial) in after:
                    ways.append((cut, "K", after[state, initial]))
            ahead[state] = min((cost + best[then][0], letter + best[then][1]) for cost, letter, then in ways)
        for _ in range(4):
            ahead = {s: min(ahead[s], (2 + ahead[made[s]][0], "I" + ahead[made[s]][1])) for s in ahead}
        best = ahead
    return best[""]


def test_long_conversations():
    draw = random.Random(4)
    for length in (5, 8, 63, 400):
        kinds = bytes(draw.choices(range(len(KINDS)), k=length))
        assert cheapest_edits(kinds) == plain_edits(kinds)


ROWS = [  # made up: every kind of fault
    (1, 0, "user", "How?"), (1, 1, "assistant", "So."),
    (2, 0, "system", "Be kind."), (2, 2, "assistant", "Hm"), (2, 5, "user", " \n"), (2, 6, "assistant", "End! "),
    (3, None, "user", "Who?"), (3, None, "user", "Who?"), (3, 1, "tool", "x."), (3, 1, None, None),
    (4, 0, "user", ""), (5, None, None, None), (None, 0, "user", "Lost."),
    *[(6, n, ("user", "assistant")[n % 2], f"Turn {n}{'.' * (n % 7 > 0)}") for n in range(500) if n % 11],
    *[(6, 1000, "user", "Again.")] * 3, (7, 0, "assistant", "long " * 100_000),
]


def test_repair_conversations(spark):
    table = spark.createDataFrame([(*row, "x") for row in ROWS], "conv_id long, turn long, role string, text string, place string")
    reports, repaired = repair_conversations(table)
    reports = {row.conv_id: row for row in reports.collect()}
    hashes = dict(map(tuple, conversation_hashes(repaired).collect()))
    turns = {}
    for row in sorted(repaired.collect(), key=lambda row: row.place):
        turns.setdefault(row.conv_id, []).append((row.role, row.text))
    assert set(reports) == {row[0] for row in ROWS}
    for conv_id, report in reports.items():
        rows = [(t, " " if r is None else r, " " if x is None else x) for c, t, r, x in ROWS if c == conv_id]
        rows.sort(key=lambda row: (row[0] is not None, row))
        faults, seen, kinds = [], set(), []
        for _, role, text in rows:
            core = text.rstrip(" \t\n\x0b\x0c\r")
            fault = "blank" if not core else "duplicate" if (role, text) in seen else "" if core[-1] in ".!?" else "truncated"
            seen.add((role, text))
            faults.append(fault)
            initial = role[:1] if role[:1] in ("s", "u", "a") else " "
            kinds.append(0 if fault in ("blank", "duplicate") else KINDS.index((initial, fault == "truncated")))
        numbers = {t for t, _, _ in rows if t is not None}
        assert report.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert [report.blank, report.duplicate, report.truncated] == [faults.count(x) for x in ("blank", "duplicate", "truncated")]
        assert report.illegal == sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
        assert (report.cost, report.audit) == plain_edits(kinds)
        left = turns.get(conv_id, [])
        assert SOUND.fullmatch("".join(role[0] for role, _ in left))
        kept = [text for edit, (_, _, text) in zip(report.audit.replace("I", ""), rows) if edit != "D"]
        assert [text for _, text in left if text] == kept
        if left:
            assert hashes[conv_id] == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in left).encode()).hexdigest()
    assert all(x.count() == 0 for x in repair_conversations(table.limit(0)))
