"""Production settings shared by the named queries and the corpus pipeline."""

from pyspark.sql import DataFrame

from cohortwise.llm.mixing import cyclic_weights, plan_mix
from cohortwise.llm.tables import Corpus
from cohortwise.llm.toxicity import ClassifierChain, fit_chain
from cohortwise.llm.url_filter import ALLOW, BLOCK

# (host, path, verdict)
URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)
CONTEXT_TOKENS = 512
SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2
MIN_COSINE = 0.98
MAX_TOXICITY = 0.5


def fit_toxicity_chain(corpus: Corpus) -> ClassifierChain:
    """Fit a classifier chain on the corpus labels: text quality first, then toxicity."""
    return fit_chain(corpus.documents, corpus.labels, ("quality", "toxic"))


def build_mix_plan(docs: DataFrame) -> DataFrame:
    """Plan a mix with cyclic source weights (3, 1, 2), a 150% word budget and up to two epochs."""
    return plan_mix(
        docs, cyclic_weights(docs, (3, 1, 2)), budget_share=1.5, max_epochs=2
    )
