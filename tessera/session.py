"""Session-level helpers: the shared work folder, lineage cuts and size-checked broadcasts."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared folder the cluster names in ``spark.checkpoint.dir``.

    On a cluster the setting must exist, because every executor has to see the
    folder.  Only a local-mode session without the setting gets a fresh folder
    of its own, which is then recorded in the session so later calls share it.
    """
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_KEY, None) or sc.getConf().get(CHECKPOINT_KEY, None)
    if not path:
        existing = sc._jsc.sc().getCheckpointDir()
        if existing.isDefined():
            path = existing.get()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_KEY} is not set; a cluster needs a shared folder for "
                "checkpoints, saved models and written tables"
            )
        path = tempfile.mkdtemp(prefix="tessera-checkpoint-")
        spark.conf.set(CHECKPOINT_KEY, path)
    if not sc._jsc.sc().getCheckpointDir().isDefined():
        sc.setCheckpointDir(path)
    return path


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared folder."""
    root = checkpoint_dir(spark)
    return os.path.join(root, "tessera", job, uuid.uuid4().hex[:12])


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and drop its lineage.

    Used before iterative work, so that a lost executor recomputes from the
    written copy rather than from the source scan.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def ship_library(spark: SparkSession) -> None:
    """Make this package importable by the session's Python workers.

    On a cluster the package is deployed with the job (``--py-files`` or an
    installed wheel), so nothing happens.  A local-mode session started from
    another folder gets a zip of the package through ``addPyFile`` once.
    """
    sc = spark.sparkContext
    if getattr(sc, "_tessera_shipped", False) or not sc.master.startswith("local"):
        return
    import zipfile

    package_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(package_dir)
    folder = tempfile.mkdtemp(prefix="tessera-lib-")
    path = os.path.join(folder, "tessera.zip")
    with zipfile.ZipFile(path, "w") as zf:
        for base, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, root))
    sc.addPyFile(path)
    sc._tessera_shipped = True


def collect_if_small(df: DataFrame, max_rows: int, what: str) -> list:
    """Collect a frame that must be model-sized; fail loudly when it is not."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"{what} has more than {max_rows} rows; it cannot be brought to the driver")
    return rows


# --- small files in the shared folder, through the Hadoop file system of the session ---------


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries of ``folder``; empty when it does not exist."""
    p, fs = _fs_path(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file, used as a commit marker; it appears under its name only when complete."""
    p, fs = _fs_path(spark, path)
    draft, _ = _fs_path(spark, os.path.join(os.path.dirname(path), f"_{os.path.basename(path)}"))
    out = fs.create(draft, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(draft, p):
        raise OSError(f"{path} could not be written")
