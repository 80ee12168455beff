"""Session settings and the shared folder that jobs write to."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Show and collect timestamps in UTC; every time the library computes is an instant."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def job(fn):
    """Mark a job entry point: its session shows and collects instants in UTC."""
    import functools

    @functools.wraps(fn)
    def run(spark: SparkSession, *args, **kwargs):
        use_utc(spark)
        return fn(spark, *args, **kwargs)

    return run


def shared_base(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write their tables, models and stream checkpoints under it, so every
    executor can read them and a lost executor costs only a recomputation.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        # A single-machine session: its own scratch folder is shared by all its tasks.
        import tempfile

        base = tempfile.mkdtemp(prefix="creditlens-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared base."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_base(spark)}/creditlens/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of ``spark``.

    Executors unpickle the functions and models of ``mapInPandas`` steps by
    module name. The package is zipped into the shared folder and added with
    ``addPyFile``, once per application. When the shared folder is not on a
    local or mounted file system, the package must be installed on the
    executors instead (for example with ``--py-files``).
    """
    import hashlib
    import io
    import os
    import zipfile
    from pathlib import Path

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    base = shared_base(spark)
    local = base[len("file:") :] if base.startswith("file:") else base
    if "://" in local:
        _SHIPPED.add(sc.applicationId)
        return
    root = Path(__file__).resolve().parent
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for path in sorted(root.rglob("*.py")):
            info = zipfile.ZipInfo(str(Path(root.name) / path.relative_to(root)), date_time=(2020, 1, 1, 0, 0, 0))
            zf.writestr(info, path.read_bytes())
    data = buf.getvalue()
    folder = f"{local}/creditlens/pylib"
    os.makedirs(folder, exist_ok=True)
    target = f"{folder}/creditlens-{hashlib.sha1(data).hexdigest()[:12]}.zip"
    if not os.path.exists(target):
        with open(target, "wb") as fh:
            fh.write(data)
    sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)
