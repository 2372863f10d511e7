import heapq
import itertools
import random

from brinelake.llm import chat

SCHEMA = "conv_id long, turn long, role string, text string, place string"


def cheapest(roles):
    """Least cost by a search over all sequences of messages, one step at a time."""
    legal = {"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
    queue, done = [(0, 0, "")], set()
    while True:
        cost, i, state = heapq.heappop(queue)
        if i == len(roles) and state == "assistant":
            return cost
        if (i, state) in done:
            continue
        done.add((i, state))
        for new in legal[state]:
            heapq.heappush(queue, (cost + chat.INSERT, i, new))
        if i < len(roles):
            for new in (*legal[state], *([state] if state else [])):
                change = chat.RELABEL * (new != roles[i]) + chat.MERGE * (new == state)
                heapq.heappush(queue, (cost + change, i + 1, new))


def transcript(rows):
    return "".join(r["rendered"] for r in sorted(rows, key=lambda r: r["place"]))


def messages(text):
    return [part.split("\n", 1)[0] for part in text.split("<|im_start|>")[1:]]


def check(spark, turns):
    """`turns`: made-up chats, as lists of (role, text)."""
    rows = [(c, t, role, text, "x") for c, chat_turns in enumerate(turns) for t, (role, text) in enumerate(chat_turns)]
    got = sorted(chat.format_chats(spark.createDataFrame(rows, SCHEMA)).collect(), key=lambda r: r["place"])
    assert len(got) == len(rows)
    for c, group in itertools.groupby(got, key=lambda r: r["conv_id"]):
        group = list(group)
        assert sum(r["cost"] for r in group) == cheapest([r if r in chat.STATES[1:] else None for r, _ in turns[c]])
        roles = messages(transcript(group))
        assert roles[-1] == "assistant" and [r for r in roles if r != "system"] == ["user", "assistant"] * (len(roles) // 2)
        assert transcript(group).count("<|im_end|>\n") == len(roles)
        assert all((text or "") in transcript(group) for _, text in turns[c])


def test_least_cost_and_legal_roles(spark):
    rng = random.Random(1)
    names = ["system", "user", "assistant", None, "bot"]
    check(spark, [[(rng.choice(names), rng.choice(["Hello.", "", None])) for _ in range(rng.randint(1, 9))] for _ in range(60)])


def test_a_chat_over_many_blocks(spark):
    rng = random.Random(2)
    check(spark, [[("user", "Hi.")], [(rng.choice(["user", "assistant", "system"]), f"Line {i}.") for i in range(3_000)], [("assistant", "Yes.")]])


def test_odd_rows(spark):
    rows = [(None, 1, "user", "a", ""), (None, None, None, None, ""), (7, 1, "user", "b", ""), (7, 1, "user", "b", "")]
    assert chat.format_chats(spark.createDataFrame(rows, SCHEMA)).count() == 4
    assert chat.format_chats(spark.createDataFrame([], SCHEMA)).count() == 0


def test_large_ids_stay_apart_beside_missing_ones(spark):
    ids = [(1 << 53) + 1, 1 << 53, None]
    rows = [(i, t, "user", "a", "") for i in ids for t in ids]
    found = chat.format_chats(spark.createDataFrame(rows, SCHEMA).coalesce(1)).collect()
    assert {(r["conv_id"], r["turn"]) for r in found} == {(i, t) for i in ids for t in ids}
