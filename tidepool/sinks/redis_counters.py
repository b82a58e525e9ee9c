"""Counters in a Redis hash, written from executors (optional adapter).

Needs the ``redis`` Python package on the executors and a reachable server;
neither is part of this project's test environment, so this adapter is not
exercised by the test suite.

Idempotence: next to the counter hash ``name`` a second hash ``name:batch``
records, per key, the last batch id applied to it.  A small server-side
script applies a delta (``add``) or a total (``set``) only when the batch id
is newer, atomically, so a retried task or a replayed batch changes nothing.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame

try:
    import redis
except ImportError:
    redis = None

# The partition writer runs in Python workers; ship it by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# KEYS: counter hash, batch hash.  ARGV: field, batch id, value, rule.
_APPLY = """
local last = redis.call('HGET', KEYS[2], ARGV[1])
if last and tonumber(last) >= tonumber(ARGV[2]) then return 0 end
if ARGV[4] == 'add' then
  redis.call('HINCRBY', KEYS[1], ARGV[1], ARGV[3])
else
  redis.call('HSET', KEYS[1], ARGV[1], ARGV[3])
end
redis.call('HSET', KEYS[2], ARGV[1], ARGV[2])
return 1
"""


def write_counters(batch: DataFrame, batch_id: int, name: str, key: str, value: str,
                   rule: str = "add", host: str = "localhost", port: int = 6379,
                   chunk: int = 500) -> None:
    """Apply one batch's rows to the Redis hash ``name``, one pipelined
    connection per partition."""
    if redis is None:
        raise RuntimeError("the redis package is not installed")
    if rule not in ("add", "set"):
        raise ValueError("rule must be 'add' or 'set'")

    def apply_partition(rows):
        client = redis.Redis(host=host, port=port)
        script = client.register_script(_APPLY)
        pipe = client.pipeline(transaction=False)
        pending = 0
        for row in rows:
            script(keys=[name, f"{name}:batch"],
                   args=[row[key], batch_id, int(row[value]), rule], client=pipe)
            pending += 1
            if pending >= chunk:
                pipe.execute()
                pending = 0
        if pending:
            pipe.execute()
        client.close()

    batch.select(key, value).foreachPartition(apply_partition)
