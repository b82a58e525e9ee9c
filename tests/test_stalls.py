"""Applications that fall silent.  All log lines are made up for the tests."""

import json
import random

from pyspark.sql import functions as F

from tidepool.operators.stalls import log_activity, stalls
from tidepool.session import fresh_dir

MINUTE = 60_000


def line(event, **fields):
    return json.dumps({"Event": f"SparkListener{event}", **{name.replace("_", " "): value for name, value in fields.items()}}) + "\n"


def start(app, minute, name="etl"):
    return line("ApplicationStart", App_ID=app, App_Name=name, Timestamp=minute * MINUTE)


def found(activity):
    minutes = lambda column: (F.unix_millis(column) / MINUTE).alias(column)
    return sorted(map(tuple, stalls(activity).select("app_id", "app_name", minutes("silent_since"), minutes("resumed_at")).collect()), key=str)


def test_same_as_brute_force(spark):
    dice = random.Random(4)
    lines, times, ended, paths = [], {}, set(), {}
    for log in range(30):
        app = f"app-{log % 17}"
        paths.setdefault(app, []).append(log)
        lines.append((f"{log}", start(app, 0, f"n{log}")))
        times.setdefault(app, {0})
        for _ in range(dice.randrange(12)):
            minute = dice.randrange(400)
            times[app].add(minute)
            lines.append((f"{log}", line("JobStart", Submission_Time=minute * MINUTE, Timestamp=dice.choice([None, "5", 1.5, -1, True, 10**15]))))
        if dice.random() < 0.5:
            ended.add(app)
            lines.append((f"{log}", line("ApplicationEnd")))
    lines += [("no start", line("JobStart", Submission_Time=9999 * MINUTE)), ("1", "oops"), ("1", None), ("1", "[1]"), ("1", start("x", 5)[:40])]
    clock = max(map(max, times.values()))
    expected = []
    for app, minutes in times.items():
        minutes = sorted(minutes)
        for a, b in zip(minutes, minutes[1:] + [None]):
            if (clock if b is None and app not in ended else b or a) - a > 30:
                expected.append((app, min(f"n{log}" for log in paths[app]), float(a), b and float(b)))
    dice.shuffle(lines)
    assert found(log_activity(spark.createDataFrame(lines * 2, "log_path string, line string"))) == sorted(expected, key=str)


def test_no_lines(spark):
    assert found(log_activity(spark.createDataFrame([], "log_path string, line string"))) == []
