"""Broadcast factories for objects that each Python worker builds once and reuses across tasks."""

from collections.abc import Callable
from functools import partial
from pathlib import Path

from pyspark import cloudpickle
from pyspark.sql import SparkSession


def broadcast_factory[Tool](factory: Callable[[], Tool]) -> Callable[[], Tool]:
    """Broadcast a factory and return a getter that lazily calls it once per worker.

    The serialized factory must be of bounded size. The instance it creates is cached, along with
    its internal caches, in the worker's copy of the broadcast variable.
    """
    broadcast_state = SparkSession.active().sparkContext.broadcast(
        {"recipe": cloudpickle.dumps(factory)}
    )

    def get_or_create() -> Tool:
        if "tool" not in broadcast_state.value:
            broadcast_state.value["tool"] = cloudpickle.loads(
                broadcast_state.value["recipe"]
            )()
        return broadcast_state.value["tool"]

    return get_or_create


def broadcast_file_factory[Tool](
    path: str, factory: Callable[[bytes], Tool]
) -> Callable[[], Tool]:
    """Bind a vocabulary file's contents to a factory and pass it to ``broadcast_factory``.

    The file only needs to exist on the driver.
    """
    return broadcast_factory(partial(factory, Path(path).read_bytes()))
