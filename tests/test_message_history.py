"""The JSON ingest and author sessions: copies, broken lines, restarts and any arrival order."""

from __future__ import annotations

import datetime
import json
import os
import random

from tally.plans import messages
from tally.sources.messages import MESSAGE_SCHEMA

UTC = datetime.timezone.utc
START = datetime.datetime(2026, 3, 2, 9, 0, 0, 123456, tzinfo=UTC)


def _message(number: int, minutes: float, user: str = "u", text: str | None = "t") -> dict:
    # Messages made up for the test.
    time = (START + datetime.timedelta(minutes=minutes)).isoformat().replace("+00:00", "Z")
    return {"message_id": number, "created_at": time, "received_at": time, "user_name": user, "text": text}


def _land(folder: str, name: str, lines: list) -> None:
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/.{name}", "w", encoding="utf-8") as out:
        out.writelines((x if isinstance(x, str) else json.dumps(x, ensure_ascii=False)) + "\n" for x in lines)
    os.rename(f"{folder}/.{name}", f"{folder}/{name}")


def test_a_copy_after_a_restart_adds_no_row(spark, scratch):
    landing, out, checkpoint = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/checkpoint"
    big = 2 ** 63 - 1
    first = [_message(1, 0, text='  "quoted" \U0001F600 '), _message(big, 1, text=None), _message(2, 2, text="")]
    without_text = _message(3, 3)
    del without_text["text"]
    broken = ['{"message_id": 9, "text": "cut', "no json", '{"message_id": "word"}', "{}"]
    _land(landing, "1.json", first + broken[:2])
    messages.run_json_ingest(spark, landing, out, checkpoint)
    _land(landing, "2.json", [first[1], without_text, first[0], without_text, *broken[2:]])
    _land(landing, "3.json", [first[2]])
    for _ in range(2):  # the second call finds nothing new
        messages.run_json_ingest(spark, landing, out, checkpoint, max_files_per_trigger=1)
    rows = {r.message_id: r for r in messages.read_ingested(spark, out).collect()}
    assert messages.read_ingested(spark, out).count() == 4 and {*rows} == {1, 2, 3, big}
    assert [rows[i].text for i in (1, big, 2, 3)] == ['  "quoted" \U0001F600 ', None, "", None]
    assert rows[1].created_at.astimezone(UTC) == START
    found = messages.read_broken(spark, out).collect()
    assert sorted(r.line for r in found) == sorted(broken)
    assert {os.path.basename(r.path) for r in found} == {"1.json", "2.json"}


def _expected_sessions(rows: list[dict]) -> list[tuple]:
    """User, minutes of the first and last message, and number of messages of each session."""
    found = []
    for user in sorted({r["user_name"] for r in rows}):
        times = sorted({r["message_id"]: datetime.datetime.fromisoformat(r["created_at"])
                        for r in rows if r["user_name"] == user}.values())
        for before, time in zip([None, *times], times):
            if before is None or time - before >= datetime.timedelta(minutes=30):
                found.append([user, time, time, 0])
            found[-1][2:] = [time, found[-1][3] + 1]
    return sorted(map(tuple, found))


def test_sessions_do_not_depend_on_arrival_order(spark, scratch):
    chance = random.Random(2)
    rows = [_message(i, chance.randrange(3000) / 2, chance.choice("abbbbB"), chance.choice([None, "x"])) for i in range(150)]
    # Exactly half an hour apart, just less, and a late message that joins two sessions.
    rows += [_message(200, 0, "edge"), _message(201, 30, "edge"), _message(202, 59.99, "edge"),
             _message(203, 0, "late"), _message(204, 50, "late"), _message(205, 25, "late")]
    rows += chance.sample(rows, 40)
    for turn in range(2):
        landing = f"{scratch}/landing{turn}"
        for part in range(3):
            _land(landing, f"{part}.json", rows[part::3])
        stream = spark.readStream.schema(MESSAGE_SCHEMA).option("maxFilesPerTrigger", "1").json(landing)
        out = f"{scratch}/spans{turn}"
        messages.run_author_sessions(spark, stream, out, f"{scratch}/checkpoint{turn}")
        found = [(r.user_name, r.session_start.astimezone(UTC), r.session_end.astimezone(UTC), r.messages)
                 for r in messages.read_author_sessions(spark, out).collect()]
        assert sorted(found) == _expected_sessions(rows)
        chance.shuffle(rows)


def test_sessions_of_an_empty_feed(spark, scratch):
    os.makedirs(f"{scratch}/landing")
    stream = spark.readStream.schema(MESSAGE_SCHEMA).json(f"{scratch}/landing")
    messages.run_author_sessions(spark, stream, f"{scratch}/spans", f"{scratch}/checkpoint")
    assert messages.read_author_sessions(spark, f"{scratch}/spans").collect() == []
