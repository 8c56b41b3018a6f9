"""Tests that memory is released rather than accumulating across tasks and stages."""

import subprocess
import sys
from pathlib import Path

from stridewatch import session

# Run in a subprocess so that the allocators hold no memory from other tests.
TASK_SCRIPT = """
import os
import pyarrow as pa
from stridewatch.llm.batches import releasing_memory

def resident():
    with open("/proc/self/statm") as pages:
        return int(pages.read().split()[1]) * os.sysconf("SC_PAGE_SIZE")

@releasing_memory
def work(batches):
    for size in batches:
        scratch = [(pa.repeat(1, size // 8), b"x" * size) for _ in range(2000)]
        yield scratch[-1]

list(work([8]))
before = resident()
kept = list(work([2**15]))
print(resident() - before)
"""


def test_python_task_releases_working_memory():
    rss_growth = int(
        subprocess.check_output(
            [sys.executable, "-c", TASK_SCRIPT], cwd=Path(session.__file__).parents[1]
        )
    )
    assert rss_growth < 32 * 2**20


def test_release_memory_runs_one_gc_task_per_core_on_cluster(spark, monkeypatch):
    def get_gc_count() -> int:
        collectors = (
            spark._jvm.java.lang.management.ManagementFactory.getGarbageCollectorMXBeans()
        )
        bean_class = spark._jvm.java.lang.Class.forName(
            "java.lang.management.GarbageCollectorMXBean"
        )
        count_method = bean_class.getMethod("getCollectionCount", None)
        return sum(count_method.invoke(collector, None) for collector in collectors)

    monkeypatch.setattr(session, "is_local", lambda _: False)
    spark.sparkContext.setJobGroup("release", "Release memory")
    initial_gc_count = get_gc_count()
    session.release_memory(spark)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    stages = [
        stage
        for job in tracker.getJobIdsForGroup("release")
        for stage in tracker.getJobInfo(job).stageIds
    ]
    completed_tasks = sum(
        tracker.getStageInfo(stage).numCompletedTasks for stage in stages
    )
    assert completed_tasks == spark.sparkContext.defaultParallelism
    assert get_gc_count() >= initial_gc_count + 2
