import threading
from contextlib import nullcontext

import pytest

from rowtide import memory


def test_release_memory_runs_gc_and_trims_native_heap(spark, monkeypatch):
    monkeypatch.setattr(memory, "suppress", nullcontext)
    java = spark.sparkContext._jvm.java
    java_object = java.lang.Object()
    weak_ref = java.lang.ref.WeakReference(java_object)
    spark.sparkContext._gateway._gateway_client.garbage_collect_object(
        java_object._target_id, False
    )
    memory.release_memory(spark)
    assert weak_ref.get() is None


def test_memory_is_released_periodically_until_context_exits(spark, monkeypatch):
    release_semaphore = threading.Semaphore(0)
    threads = set()

    def fake_release_memory(_):
        threads.add(threading.current_thread())
        release_semaphore.release()

    monkeypatch.setattr(memory, "release_memory", fake_release_memory)
    monkeypatch.setattr(memory, "LEAST_PAUSE_SECONDS", 0.01)
    with memory.releasing_memory(spark):
        pass
    assert not threads

    monkeypatch.setattr(memory, "_has_executors", lambda _: True)
    with pytest.raises(KeyError), memory.releasing_memory(spark):
        assert all(release_semaphore.acquire(timeout=30) for _ in range(3))
        raise KeyError
    assert not any(thread.is_alive() for thread in threads)
