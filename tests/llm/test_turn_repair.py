"""Conversation repair against a search of all edits, on small conversations made up for the tests."""

import hashlib
import heapq
import random
import re

from vitrine.llm import turn_repair

SOUND = re.compile("(s?(ua)+)?")


def _cheapest(codes):
    """Uniform-cost search over (cost, letters), with the roles so far in full."""
    queue, seen = [(0, "", 0, "")], {}
    while queue:
        cost, letters, turn, roles = heapq.heappop(queue)
        if turn == len(codes) and SOUND.fullmatch(roles):
            return cost, letters
        state = turn, roles[-1:], len(roles) == 1
        if seen.setdefault(state, (cost, letters)) != (cost, letters):
            continue
        ways = [("I", 5, 0, r) for r in "ua"]
        if turn < len(codes):
            code, more = codes[turn], 5 * codes[turn].isupper()
            ways.append(("D", 2, 1, ""))
            if code != "-":
                ways += [("K", more, 1, code.lower()), *(("R", 1 + more, 1, r) for r in "ua")]
        for letter, price, step, role in ways:
            after = roles + role
            if re.fullmatch("s?(ua)*u?", after):
                heapq.heappush(queue, (cost + price, letters + letter, turn + step, after))
    return None


def _cost(codes, letters):
    turns, total = iter(codes), 0
    for letter in letters:
        code = next(turns) if letter != "I" else ""
        total += {"D": 2, "I": 5, "K": 0, "R": 1}[letter] + 5 * (code.isupper() and letter != "D")
    assert next(turns, None) is None
    return total


def test_edits_equal_full_search(monkeypatch):
    rnd = random.Random(12)
    for _ in range(1500):
        codes = "".join(rnd.choices("suaoSUAO-", [2, 6, 6, 1, 1, 2, 2, 1, 3], k=rnd.randint(0, 9)))
        want = _cheapest(codes)
        for block in (32, 3, 1):
            monkeypatch.setattr(turn_repair, "BLOCK", block)
            found = turn_repair.cheapest_edits(codes)
            assert (_cost(codes, found), found) == want, codes


def test_long_conversation_is_searched_in_blocks():
    codes = "".join(random.Random(5).choices("suaoSUA-", k=60_000))
    letters = turn_repair.cheapest_edits(codes)
    assert len(letters.replace("I", "")) == len(codes) and _cost(codes, letters) < 2 * len(codes)


def _plain_report(rows):
    """Everything about one conversation, one turn at a time."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "", r[2] or ""))
    count, seen, codes = {"blank": 0, "duplicate": 0, "truncated": 0}, set(), ""
    for _, role, text in rows:
        role, words = role or "", (text or "").strip(" \t\n\x0b\x0c\r")
        fault = "blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else None
        seen.add((role, text))
        code = role[:1] if role[:1] in ("s", "u", "a") else "o"
        codes += code if fault is None else code.upper() if fault == "truncated" else "-"
        if fault:
            count[fault] += 1
    initials = [(r[1] or "")[:1] for r in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False))
    cost, audit = _cheapest(codes)
    lines, turns, state = [], iter(rows), ""
    for letter in audit:
        _, role, text = next(turns) if letter != "I" else (None, None, "")
        if letter != "D":
            role = role if letter == "K" else "assistant" if state == "u" else "user"
            state = role[0]
            lines.append(f"{role}:{text}")
    numbers = {r[0] for r in rows if r[0] is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    return (gaps, *count.values(), illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def test_reports_equal_plain_repair(spark):
    # Made-up chat turns: truncated, blank, repeated, and with roles and numbers missing.
    rnd, talks = random.Random(13), {}
    texts = ["Hello.", "Why?", "It is so! \n", "cut off", "ends here. ", "", " \t", None, "日本。", "x" * 5000 + "."]
    for conv in range(120):
        talks[conv] = [(rnd.choice([None, *range(9)]) if rnd.random() < 0.3 else k, rnd.choice(["user", "assistant", "system", None, "tool"]) if rnd.random() < 0.3
                        else ["user", "assistant"][k % 2], rnd.choice(texts)) for k in range(rnd.randint(1, 8))]
    rows = [(conv, *turn, "K", 0) for conv, turns in talks.items() for turn in turns]
    table = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string, code string, place int").repartition(5)
    got = {r["conv_id"]: tuple(r)[1:] for r in turn_repair.repair_reports(table).collect()}
    assert got == {conv: _plain_report(turns) for conv, turns in talks.items()}
    assert turn_repair.repair_reports(table.limit(0)).count() == 0


def test_steps_hold_repaired_turns(spark):
    rows = [(1, 0, "user", "Hi."), (1, 1, "user", "Hello."), (1, 2, "user", "Hello."), (1, 3, "user", "Bye.")]  # a made-up chat
    steps = turn_repair.repair_steps(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert [(s["edit"], s["role"], s["text"]) for s in steps] == [
        ("D", None, "Hi."), ("K", "user", "Hello."), ("D", None, "Hello."), ("R", "assistant", "Bye.")]
