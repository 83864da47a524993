"""Limit driver JVM memory usage across a long chain of Spark jobs.

Spark frees the broadcasts of finished jobs only after a garbage collection, and the JVM tends to
grow its heap rather than collect. It also retains native memory that the JIT compiler has freed.
"""

import time
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from threading import Event, Thread

from py4j.protocol import Py4JError
from pyspark.sql import SparkSession

LEAST_PAUSE_SECONDS = 5.0
# GC is slow on a large heap, so the interval grows to cap cleanup at this fraction of wall time.
TIME_SHARE = 0.05


def release_memory(spark: SparkSession) -> None:
    """Run garbage collection on the driver JVM and trim its native heap if supported."""
    sc = spark.sparkContext
    java = sc._jvm.java
    management = sc._jvm.javax.management
    java.lang.System.gc()
    with suppress(Py4JError):
        # The implementation class is not accessible by reflection, so call through the interface.
        interface = java.lang.Class.forName("javax.management.MBeanServer")
        invoke = next(
            method for method in interface.getMethods() if method.getName() == "invoke"
        )
        arguments = sc._gateway.new_array(java.lang.Object, 4)
        arguments[0] = management.ObjectName(
            "com.sun.management:type=DiagnosticCommand"
        )
        arguments[1] = "systemTrimNativeHeap"
        invoke.invoke(
            java.lang.management.ManagementFactory.getPlatformMBeanServer(), arguments
        )


def _has_executors(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] != "local"


@contextmanager
def releasing_memory(spark: SparkSession) -> Iterator[None]:
    """Release driver memory on entering the context and periodically until it exits.

    This is a no-op in local mode, where tasks share the driver's heap.
    """
    if not _has_executors(spark):
        yield
        return
    stop_event = Event()

    def release_periodically() -> None:
        while True:
            start = time.monotonic()
            release_memory(spark)
            if stop_event.wait(
                max(LEAST_PAUSE_SECONDS, (time.monotonic() - start) / TIME_SHARE)
            ):
                return

    thread = Thread(target=release_periodically, daemon=True)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()
