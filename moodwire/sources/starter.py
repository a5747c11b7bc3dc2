"""A small built-in English lexicon and phrase pools, so the jobs can run without custom data."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from moodwire.frames import create_small_df
from moodwire.operators.generators import Pools
from moodwire.schemas import LEXICON_SCHEMA

# Sentiment terms, keyed by (polarity, subjectivity).
_TERMS = {
    ("0.90", "0.90"): (
        "amazing awesome best brilliant delighted excellent fantastic flawless outstanding perfect "
        "superb thrilled wonderful"
    ),
    ("0.70", "0.75"): (
        "adore beautiful delightful excited great happy impressed impressive love loved lovely"
    ),
    ("0.50", "0.55"): (
        "better comfortable enjoy enjoyed friendly fun generous glad good grateful helpful kind "
        "nice pleasant pleased recommend reliable satisfied thanks"
    ),
    ("0.30", "0.35"): (
        "affordable clean decent easy fair fast fine handy improved quick smooth solid stable "
        "sturdy tidy useful"
    ),
    ("-0.30", "0.35"): (
        "clumsy confusing delayed difficult dull expensive flimsy laggy late messy noisy slow "
        "stuck unclear"
    ),
    ("-0.50", "0.55"): (
        "annoying avoid bad boring broken buggy crashed crashes failed fails faulty overpriced "
        "poor rude sad unhappy unreliable waste worse wrong"
    ),
    ("-0.70", "0.75"): (
        "angry disappointed disappointing frustrated frustrating hate hated hates ugly "
        "unacceptable useless"
    ),
    ("-0.90", "0.90"): (
        "appalling awful disaster disgusting dreadful furious horrible nightmare pathetic terrible "
        "worst"
    ),
}
# Modifiers that scale the next term's score, keyed by intensity.
_MODIFIERS = {
    "0.50": "barely slightly somewhat",
    "1.25": "quite really so very",
    "1.50": "absolutely extremely highly incredibly totally truly utterly",
}
_NEGATORS = (
    "aren't can't didn't doesn't don't hardly isn't never no not wasn't weren't won't"
)

STARTER_POOLS = Pools(
    phrases={
        "positive": (
            "Delivery was quick and the packaging is lovely!",
            "Really good battery life on this phone.",
            "Not bad at all for the price.",
            "The evening workshop was EXCELLENT. #learning",
            "So pleased with how the garden turned out.",
        ),
        "neutral": (
            "The parcel arrives on Tuesday.",
            "Moving our reports to the new cluster.",
            "Good screen, bad keyboard.",
            "Meeting at the station at 10:30.",
            "Opening hours are listed at https://example.org/hours",
        ),
        "negative": (
            "Checkout is very slow tonight.",
            "The manual isn't good.",
            "Extremely awful sound; the speaker is broken.",
            "Third failed payment in a row @helpdesk",
            "What a dreadful queue at the ferry.",
        ),
    },
    users=tuple(f"load_user_{number}" for number in range(1, 9)),
)


def starter_lexicon(spark: SparkSession) -> DataFrame:
    """Return a lexicon DataFrame of about 150 common words."""
    terms = [
        (word, "term", Decimal(polarity), Decimal(subjectivity), None)
        for (polarity, subjectivity), words in _TERMS.items()
        for word in words.split()
    ]
    modifiers = [
        (word, "modifier", None, None, Decimal(intensity))
        for intensity, words in _MODIFIERS.items()
        for word in words.split()
    ]
    negators = [(word, "negator", None, None, None) for word in _NEGATORS.split()]
    return create_small_df(spark, terms + modifiers + negators, LEXICON_SCHEMA)
