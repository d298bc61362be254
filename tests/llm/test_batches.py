"""Tests that worker code receives size-limited batches and runs without the package installed."""

import pickle
import subprocess
import sys
from pathlib import Path

import pyarrow as pa
from pyspark import cloudpickle

from quotelens.llm import token_shards
from quotelens.llm.batches import BATCH_BYTES, map_text_batches, map_texts
from quotelens.llm.bpe import ByteBpe
from quotelens.llm.lexicon import Lexicon
from quotelens.llm.toxicity import ToxicityModel
from quotelens.llm.vocabulary import TOKENIZER_FILE, tokenizer_path
from tests.support import rows_of


def test_limits_batch_size_for_long_texts(spark):
    text_expr = f"repeat('x', {BATCH_BYTES // 4}) AS text"
    docs_df = spark.range(0, 20, numPartitions=1).selectExpr(text_expr)
    batch_sizes = map_text_batches(
        docs_df, "text", lambda texts: [len(texts)] * len(texts), "int"
    )
    assert max(rows_of(docs_df.select(batch_sizes))) <= (5,)


def test_converts_null_and_invalid_utf8_to_valid_strings(spark):
    # The second text is intentionally invalid UTF-8.
    docs_df = spark.sql("SELECT explode(array(NULL, string(X'61FF'))) AS text")
    assert rows_of(docs_df.select(map_texts(docs_df, "text", str, "string"))) == [
        ("",),
        ("a�",),
    ]


def test_worker_code_runs_without_package_installed(tmp_path):
    tokenizer = ByteBpe({bytes([value]): value for value in range(256)})
    model = ToxicityModel(Lexicon({"nitwit": 1.0}))
    tokenizer_config = Path(tokenizer_path(TOKENIZER_FILE)).read_text("utf-8")
    build_encoder = token_shards._build_encoder

    def run_task():
        id_lists = tokenizer.encode(["hello"]), build_encoder(tokenizer_config)(
            pa.array(["hello"])
        )
        return [ids.to_pylist() for ids in id_lists], model.scores(["nitwits"])

    script = (
        "import pickle; pickle.dump(pickle.load(sys.stdin.buffer)(), sys.stdout.buffer)"
    )
    command = [
        sys.executable,
        "-c",
        f"import sys; sys.modules['quotelens'] = None; {script}",
    ]
    result = subprocess.check_output(
        command, input=cloudpickle.dumps(run_task), cwd=tmp_path
    )
    assert pickle.loads(result) == run_task()
