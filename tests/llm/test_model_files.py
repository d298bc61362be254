"""Tests that models predict identically after save and load. Insults and URLs are synthetic."""

import pytest
from pyspark.errors import AnalysisException

from quotelens.llm import model_files
from quotelens.llm.language_id import train_language_model
from quotelens.llm.lexicon import Lexicon
from quotelens.llm.toxicity import ToxicityModel
from quotelens.llm.url_filter import UrlModel, classify_urls
from tests.support import rows_of

LEXICON = Lexicon(
    {"zorbag": 0.9, "dorbag": 0.3}, {"zorbag": 0.5}, frozenset({"corbag"})
)
GREETINGS = [
    ("hola que tal", "es"),
    ("ciao come stai", "it"),
    ("guten tag schön", "de"),
]


@pytest.mark.parametrize("lexicon", [LEXICON, Lexicon({})])
def test_toxicity_model_round_trip_preserves_term_order(spark, tmp_path, lexicon):
    model = ToxicityModel(lexicon, (-3.0, 1.0, 2.0, 0.1, 0.0))
    model_dir = f"{tmp_path}/model"
    model_files.save_toxicity_model(spark, model, model_dir)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        model_files.save_toxicity_model(spark, ToxicityModel(lexicon), model_dir)
    loaded = model_files.load_toxicity_model(spark, model_dir)
    assert loaded == model and list(loaded.lexicon.weights) == list(lexicon.weights)


@pytest.mark.parametrize("examples", [GREETINGS, []])
def test_language_model_round_trip_preserves_predictions(
    spark, frame, tmp_path, examples
):
    model = train_language_model(frame("text string, lang string", examples))
    model_files.save_language_model(spark, model, f"{tmp_path}/model")
    loaded = model_files.load_language_model(spark, f"{tmp_path}/model")
    texts = ["", "hola ciao", *dict(GREETINGS)]
    assert list(map(loaded.predict, texts)) == list(map(model.predict, texts))
    assert [(text, loaded.predict(text)[0]) for text, _ in examples] == examples


def test_url_model_round_trip_preserves_predictions(spark, frame, tmp_path):
    hosts = {"library.example": False, "win-cash.test": True}
    rows = [(f"https://{host}/{n}", hosts[host]) for host in hosts for n in range(40)]
    model = UrlModel.fit(frame("url string, is_rejected boolean", rows), order=2)
    model_files.save_url_model(spark, model, f"{tmp_path}/model")
    loaded = model_files.load_url_model(spark, f"{tmp_path}/model")
    pages = frame("url string", [(f"https://{host}/new",) for host in hosts])
    columns = ("url", "verdict", "log_ratio", "block_probability")
    expected, actual = (
        rows_of(classify_urls(pages, [], m), *columns) for m in (model, loaded)
    )
    assert actual == expected and [row[1] for row in actual] == ["allow", "block"]
