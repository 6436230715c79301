"""Conversation repair against a search through all lists of edits. The chats are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import itertools
import random
import re

from shelfscope.llm import dialogues

SCHEMA = "conv_id long, turn long, role string, text string, cost string, seen string"


def plain_repair(rows):
    """Cheapest edits by trying them in order of cost and string, and all counts by their definitions."""
    rows = [(t, " " if role is None else role, " " if text is None else text) for t, role, text in rows]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    faults, said = [], set()
    for _, role, text in rows:
        words = re.sub(r"[\x20\x09-\x0D]", "", text)
        faults.append("blank" if not words else "duplicate" if (role, text) in said else "" if words[-1] in ".!?" else "truncated")
        said.add((role, text))
    heap, best = [(0, "", 0, ())], None
    done = set()
    while best is None:
        cost, audit, at, out = heapq.heappop(heap)
        initials = "".join(line[:1] for line in out)
        if (at, initials[-1:]) in done:
            continue
        done.add((at, initials[-1:]))
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", initials):
            best = cost, audit, out
            break
        steps = [("I", 3, at, f"{role}:") for role in ("user", "assistant")]
        if at < len(rows):
            steps.append(("D", 4, at + 1, None))
            if faults[at] not in ("blank", "duplicate"):
                more = 3 * (faults[at] == "truncated")
                _, role, text = rows[at]
                steps.append(("K", more, at + 1, f"{role}:{text}"))
                steps += [("R", 3 + more, at + 1, f"{new}:{text}") for new in ("user", "assistant")]
        for letter, more, there, line in steps:
            longer = out if line is None else (*out, line)
            if re.fullmatch("s?(ua)*u?", "".join(x[:1] for x in longer)):
                heapq.heappush(heap, (cost + more, audit + letter, there, longer))
    turns = {t for t, *_ in rows if t is not None}
    pairs = [a[1][:1] + b[1][:1] for a, b in itertools.pairwise(rows)]
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, faults.count("blank"), faults.count("duplicate"),
            faults.count("truncated"), sum(p not in ("su", "ua", "au") for p in pairs), best[0], best[1],
            hashlib.sha256("\n".join(best[2]).encode()).hexdigest())


def test_repairs_match_a_full_search(spark):
    rng = random.Random(8)
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", None]
    texts = ["Yes.", "No!", "Why? ", "cut off", "", " \n", None, "é.", "one. two", "three?", "four.", "five."]
    rows = []
    for conv in range(400):
        many = rng.choice([1, 3, 8, 14])
        for _ in range(rng.randint(1, many)):
            rows.append((conv, rng.choice([None, *range(many)]), rng.choice(roles), rng.choice(texts), "x", "x"))
    for turn in range(300):                          # long runs of one speaker leave many equally cheap repairs
        rows += [(None, turn, "user", f"{turn}.", "x", "x"), (999, turn, rng.choice(roles[:2]), f"{turn % 200}.", "x", "x")]
    got = dialogues.repair(spark.createDataFrame(rows, SCHEMA).repartition(7)).collect()
    conversations = {}
    for conv, *row in rows:
        conversations.setdefault(conv, []).append(tuple(row[:3]))
    assert len(got) == len(conversations)
    for conv_id, *found in got:
        assert tuple(found) == plain_repair(conversations[conv_id]), conversations[conv_id]


def test_strings_compare_like_text_even_if_hashes_collide(monkeypatch):
    for base in (dialogues.BASE, 0):                 # base 0: a string's hash is that of its last letter
        monkeypatch.setattr(dialogues, "BASE", base)
        rng, strings, texts = random.Random(2), dialogues.EditStrings(), {0: ""}
        for _ in range(300):
            parent = rng.choice(list(texts)[-40:])
            for letter in rng.sample("DIK", rng.randint(1, 2)):
                if texts[parent] + letter not in texts.values():
                    texts[strings.add(parent, letter)] = texts[parent] + letter
        for a, b in itertools.product(rng.sample(list(texts), 80), repeat=2):
            assert strings.less(a, b) == (texts[a] < texts[b])
        assert all(strings.text(n) == t for n, t in texts.items())


def test_empty_table(spark):
    assert dialogues.repair(spark.createDataFrame([], SCHEMA)).count() == 0
