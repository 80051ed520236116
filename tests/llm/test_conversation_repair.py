"""Conversation repair against a search over all edits, on made-up chat turns."""

import hashlib
import heapq
import random
import re

from aerotrace.llm.conversation_repair import cheapest_edits, plan_repairs, repair_report, repair_turns

TURNS = "conv_id bigint, turn bigint, role string, text string"


def plain_report(rows):
    """All columns of one conversation, from its (turn, role, text) in order."""
    faults, seen = [], set()
    for _, role, text in rows:
        spoken = re.findall(r"[^\x20\x09-\x0D]", text)
        faults.append("blank" if not spoken else "duplicate" if (role, text) in seen
                      else "truncated" if spoken[-1] not in ".!?" else "")
        seen.add((role, text))
    numbers = {turn for turn, _, _ in rows if turn is not None}
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    heap, done = [(0, "", 0, "", ())], set()
    while True:  # cheapest first, then the least audit
        cost, audit, place, said, turns = heapq.heappop(heap)
        if place == len(rows) and said in ("", "a"):
            break
        if (place, said) in done:
            continue
        done.add((place, said))
        wanted = "assistant" if said == "u" else "user"
        heapq.heappush(heap, (cost + 2, audit + "I", place, wanted[0], turns + ((wanted, ""),)))
        if place < len(rows):
            (_, role, text), fault = rows[place], faults[place]
            more = cost + (fault == "truncated")
            heapq.heappush(heap, (cost + 3, audit + "D", place + 1, said, turns))
            if fault not in ("blank", "duplicate"):
                heapq.heappush(heap, (more + 2, audit + "R", place + 1, wanted[0], turns + ((wanted, text),)))
                if role[:1] == wanted[0] or (role[:1] == "s" and not said):
                    heapq.heappush(heap, (more, audit + "K", place + 1, role[:1], turns + ((role, text),)))
    lines = "\n".join(f"{role}:{text}" for role, text in turns)
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *(
        faults.count(name) for name in ("blank", "duplicate", "truncated")), illegal, cost, audit,
        hashlib.sha256(lines.encode()).hexdigest())


def in_order(turn):
    number, role, text = turn
    return number is not None, number or 0, role, hashlib.sha256(text.encode()).digest()


def test_random_conversations_equal_a_search_over_all_edits(spark):
    random_ = random.Random(5)
    roles = ["user", "assistant", "system", "tool", "supervisor", "", " "]
    texts = ["One.", "Two?", "three", "", " \t\n", "Four!\n", "five. \x1c", "Ünï."]
    rows = []
    for conversation in range(400):
        for turn in range(random_.choice([1, 2, 3, 5, 8, 12])):
            rows.append((conversation, random_.choice([turn, turn, turn, turn + 1, None]),
                         random_.choice(roles if random_.random() < 0.3 else roles[:2]), random_.choice(texts)))
    report = repair_report(spark.createDataFrame(rows, TURNS))
    found = {row["conv_id"]: tuple(row)[1:] for row in report.collect()}
    for conversation in range(400):
        own = sorted((row[1:] for row in rows if row[0] == conversation), key=in_order)
        assert found[conversation] == plain_report(own), own


def test_endings_are_shared_and_ties_take_the_first_audit():
    signatures = ["", "ua", "sua", "uua", "uuua", "a", "Ua", "xua", "s"]
    ordered = sorted(signatures, key=lambda text: text[::-1])
    found = dict(zip(ordered, cheapest_edits(ordered)))
    assert found == {"": (0, ""), "ua": (0, "KK"), "sua": (0, "KKK"), "uua": (2, "KIKK"), "uuua": (2, "KRKK"),
                     "a": (2, "IK"), "Ua": (1, "KK"), "xua": (3, "DKK"), "s": (3, "D")}
    assert all(found[one] == next(cheapest_edits([one])) for one in signatures)


def test_odd_rows_columns_and_lost_conversations(spark):
    schema = TURNS + ", signature string, audit int"
    turns = spark.createDataFrame([
        (None, 0, None, None, "clash", 1), (None, None, "user", "Hello.", None, None), (7, None, None, "x", None, None),
        *((8, turn, ("user", "assistant")[turn % 2], f"Turn {turn}.", None, None) for turn in range(30_000)),
        (9, 3, "user", "long " * 200_000 + ".", None, None)], schema)
    known = spark.createDataFrame([(None,), (7,), (8,), (9,), (10,), (10,)], "conv_id bigint")
    found = {row["conv_id"]: row for row in repair_report(turns, known).collect()}
    assert set(found) == {None, 7, 8, 9, 10}
    assert (found[10]["cost"], found[10]["audit"], found[10]["repaired_sha256"]) == (0, "", hashlib.sha256().hexdigest())
    assert found[8]["audit"] == "K" * 30_000 and found[8]["gaps"] == 0
    assert found[9]["audit"] == "KI" and found[None]["audit"] == "KDI"
    repaired = repair_turns(turns, plan_repairs(turns)).where("conv_id = 9").orderBy("place").collect()
    assert [(row["edit"], row["role"], len(row["text"])) for row in repaired] == [
        ("K", "user", 1_000_001), ("I", "assistant", 0)]
    assert repair_report(turns.limit(0)).count() == 0
