"""Trees of shared openings and repairs of conversations; every turn here is made up for the test."""

import hashlib
import heapq
import random
import re
from collections import defaultdict

from emporia.llm.prefix_tree import SpillingQueue, prefix_tree
from emporia.llm.turn_repair import Search, repair_report, repair_turns

TURNS = "conv_id long, turn int, role string, text string, depth string, a string, fault string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def table(spark, rows):
    """Turns with columns whose names the operators use themselves."""
    return spark.createDataFrame([(*r, "x", "x", "x") for r in rows], TURNS)


def conversations_of(rows):
    found = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            found[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    return {c: sorted(turns) for c, turns in found.items()}


def tree_by_loops(rows, without_turns=()):
    members = defaultdict(list)
    paths = {c: [t[2:] for t in turns] for c, turns in conversations_of(rows).items()} | {c: [] for c in without_turns}
    for c, path in paths.items():
        for d in range(len(path) + 1):
            members[tuple(path[:d])].append(c)
    out = []
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[:len(n)] == n for m in members)]
        saved = sum((len(members[n]) - 1) * len(WORD.findall(n[-1][1])) for n in below if n)
        ends = ",".join(str(c) for c in sorted(convs) if len(paths[c]) == len(node))
        out.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
                    sum(len(n) == len(node) + 1 for n in below), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out)


def random_turns(seed):
    r = random.Random(seed)
    texts = ["yes", "no no", "", None, "a b c", "long " * 3000]
    rows = [(c, r.choice([None, *range(6)]), r.choice(["user", "assistant", None]), r.choice(texts)) for c in range(-20, 60)
            for _ in range(r.randint(1, 5))]
    same = [(c, t, "user" if t % 2 else "assistant", "same") for c in range(9000, 9080) for t in range(4)]
    return rows + same + rows[:5] + [(None, 1, "user", "no conversation")]


def test_tree_equals_plain_loops_also_when_messages_spill(spark):
    rows = random_turns(1)
    empty = spark.createDataFrame([(5000,), (-3,), (None,)], "conv_id long")
    for in_memory in (500_000, 3):
        got = prefix_tree(table(spark, rows), empty, in_memory=in_memory).collect()
        assert sorted(tuple(r) for r in got) == tree_by_loops(rows, [5000])


def test_tree_without_turns_or_conversations(spark):
    assert prefix_tree(table(spark, [])).collect() == []
    only = prefix_tree(table(spark, []), spark.createDataFrame([(4,)], "conv_id long")).collect()
    assert [tuple(r) for r in only] == tree_by_loops([], [4])


def test_queue_returns_every_message_in_order():
    r, queue = random.Random(2), SpillingQueue(in_memory=7)
    messages = [(r.randint(0, 40), i) for i in range(1000)]
    for m in messages:
        queue.push(m)
    assert [m for key in range(41) for m in queue.pop((key,))] == sorted(messages)


def cheapest(turns, faults):
    """Cheapest edits of one conversation, by a search over all of them in order of cost and letters."""
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, letters, i, last, made = heapq.heappop(heap)
        if i == len(turns) and last in ("", "a"):
            return cost, letters, made
        if (i, last) in done:
            continue
        done.add((i, last))
        role = "assistant" if last == "u" else "user"
        heapq.heappush(heap, (cost + 5, letters + "I", i, role[0], (*made, f"{role}:")))
        if i < len(turns):
            (own, text), extra = turns[i], 5 * (faults[i] == "truncated")
            heapq.heappush(heap, (cost + 2, letters + "D", i + 1, last, made))
            if faults[i] not in ("blank", "duplicate"):
                if own[:1] == role[0] or own[:1] == "s" and not last:
                    heapq.heappush(heap, (cost + extra, letters + "K", i + 1, own[0], (*made, f"{own}:{text}")))
                heapq.heappush(heap, (cost + extra + 1, letters + "R", i + 1, role[0], (*made, f"{role}:{text}")))


def report_by_loops(rows):
    out = []
    for c, turns in conversations_of(rows).items():
        faults, seen = [], set()
        for *_, role, text in turns:
            said = text.strip(" \t\n\x0b\x0c\r")
            faults.append("blank" if not said else "duplicate" if (role, text) in seen else "" if said[-1] in ".!?" else "truncated")
            seen.add((role, text))
        numbers = {t for known, t, *_ in turns if known}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        illegal = sum(a[2][:1] + b[2][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        cost, letters, made = cheapest([t[2:] for t in turns], faults)
        out.append((c, gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, letters,
                    hashlib.sha256("\n".join(made).encode()).hexdigest()))
    return sorted(out)


def test_repairs_equal_a_full_search(spark):
    r = random.Random(3)
    texts = ["Yes.", "No!", "Why?  ", "cut off", "", None, " \n", "x\u001c", "Go on. " * 2000]
    roles = ["user", "assistant", "system", "tool", None, "User"]
    rows = [(c, r.choice([None, *range(-2, 12)]), r.choice(roles[:r.randint(1, 6)]), r.choice(texts) if r.random() < .5 else f"{r.random()}.")
            for c in range(400) for _ in range(r.randint(1, 9))]
    rows += [(None, 1, "user", "No conversation.")]
    got = repair_report(repair_turns(table(spark, rows))).collect()
    assert sorted(tuple(g) for g in got) == report_by_loops(rows)
    assert repair_report(repair_turns(table(spark, []))).collect() == []


def test_edits_hold_the_repaired_turns(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "assistant", "Hello."), (1, 2, "assistant", "Hello."), (1, 3, "assistant", "Bye.")]
    got = repair_turns(table(spark, rows)).collect()
    assert [(g["turn"], g["fault"], g["edit"], g["role"], g["text"]) for g in got] == [
        ("0", "", "K", "system", "Be kind."), ("1", "", "R", "user", "Hello."), ("2", "duplicate", "D", None, None),
        ("3", "", "K", "assistant", "Bye.")]


def test_settled_edits_leave_the_search():
    settled = []
    search = Search(lambda edit: settled.append(edit.kind))
    for i in range(20_000):
        search.turn(("user", "assistant")[i % 2], "")
        assert len(settled) > i - 10
    search.end()
    assert "".join(settled) == "K" * 20_000


def test_a_long_conversation_without_a_known_role_is_settled_at_its_end(spark):
    rows = [(1, i, "tool", f"Result {i}.") for i in range(20_001)]
    report = repair_report(repair_turns(table(spark, rows))).first()
    assert (report["cost"], report["audit"]) == (20_002, "D" + "R" * 20_000)
