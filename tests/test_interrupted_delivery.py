"""A publisher that is stopped half-way: after a restart every message has gone out once. The broker is made up for the tests."""

import os
import uuid

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from cargolens import jobs
from cargolens.streaming import jobs as S
from cargolens.tables import read_table
from tests.conftest import data_dir


def broker(spark, folder, most=None, refused=0):
    """A publisher that keeps one file for each message it takes, and breaks after ``most``; and the list of what it took."""
    os.makedirs(folder, exist_ok=True)

    def send(batches):
        for pdf in batches:
            for row in pdf.itertuples():
                if most is not None and len(os.listdir(folder)) >= most:
                    raise RuntimeError("the publisher stops here")
                if int(row.message_id[:4], 16) % 100 >= refused:
                    open(f"{folder}/{row.message_id}-{uuid.uuid4().hex}", "w").close()
            yield pdf.assign(published=[int(m[:4], 16) % 100 >= refused for m in pdf.message_id])

    def accepted(claims):
        took = [(name.split("-")[0],) for name in os.listdir(folder)]
        return spark.createDataFrame(took, "message_id string")

    return (lambda messages: messages.mapInPandas(send, messages.schema.simpleString()[7:-1].replace(":", " ") + ", published boolean")), accepted


@pytest.mark.parametrize("refused", [0, 20])
def test_no_message_goes_out_twice(spark, tmp_path, refused):
    d = data_dir("sf0.001")
    ledger = f"{tmp_path}/ledger"
    rows = jobs.tracking_events(spark, d).withColumn("seq_nbr", F.lit(1).cast("long"))
    fields = {f.split()[0] for f in S.LEDGER_SCHEMA.split(", ")}
    rows = rows.withColumn("inserted_at", F.lit("")).withColumn("_version", F.struct("seq_nbr", F.lit(0).cast("bigint").alias("batch")))
    rows.select(*[c for c in rows.columns if c in fields]).write.parquet(ledger)

    def run(publisher, accepted):
        S.start_delivery_stream(spark, ledger, lambda: (read_table(spark, d, "event_types"), None), f"{tmp_path}/out",
                                f"{tmp_path}/status", f"{tmp_path}/chk", publisher=publisher, accepted=accepted).awaitTermination()

    log = f"{tmp_path}/broker"
    with pytest.raises(StreamingQueryException):
        run(*broker(spark, log, most=40, refused=refused))
    stopped = len(os.listdir(log))
    assert stopped >= 40
    run(*broker(spark, log, refused=refused))
    took = [name.split("-")[0] for name in os.listdir(log)]
    assert len(took) == len(set(took)) > stopped
    states = {r.delivery_status for r in S.delivery_status(spark, f"{tmp_path}/status").collect()}
    assert states == {"Delivered", "Error"} | ({"DeadLetter"} if refused else set())
    claims = spark.read.option("recursiveFileLookup", "true").parquet(f"{tmp_path}/out").select("message_id").distinct().count()
    assert len(took) == claims if not refused else len(took) < claims
