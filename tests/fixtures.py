"""A small hand-written corpus; its titles and bodies are made up for the
tests."""

import datetime

from textdex.index import Index


def ts(h, m, s, ms=0):
    return datetime.datetime(2023, 12, 22, h, m, s, ms * 1000)


SMALL_CORPUS = [
    (1, "儿童头痛", "儿童头痛要休息", ts(12, 58, 0)),
    (2, "儿童发热", "可能头痛", ts(12, 58, 0, 120)),
    (3, "成人头痛", "多喝水", ts(12, 58, 1)),
    (4, "湿气重", "少吃冷食", ts(12, 58, 2)),
    (5, "天气潮湿", "湿气", ts(12, 58, 3)),
    (6, "云朵慢慢往北飘", "静静湖面", ts(12, 58, 4, 500)),
    (7, "Vitamin B12", "big bad wolf", ts(12, 58, 5)),
    (8, "", "", ts(12, 58, 6)),
    (9, "儿童头痛", "儿童头痛要休息", ts(12, 58, 7)),
]


def small_docs(spark):
    return spark.createDataFrame(SMALL_CORPUS, "doc_id bigint, title string, body string, create_at timestamp")


def small_index(spark):
    return Index.from_documents(small_docs(spark))


def scored(df):
    return [(r["doc_id"], round(r["score"], 6)) for r in df.orderBy(df.score.desc(), "doc_id").collect()]


def ids(df):
    return sorted(r["doc_id"] for r in df.collect())
