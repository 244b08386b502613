"""Elasticsearch sink using the ``elasticsearch-spark`` connector."""

from urllib.parse import parse_qsl

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class SearchIndex:
    """An Elasticsearch index identified by ``address`` and ``name``.

    ``address`` is ``host:port[,host:port]``, optionally followed by connector options such as ``?es.net.ssl=true``.
    """

    FORMAT = "org.elasticsearch.spark.sql"

    def __init__(self, address: str, name: str):
        nodes, _, query_string = address.partition("?")
        index_options = {
            "es.resource": name,
            "es.mapping.id": "record_key",
            "es.mapping.exclude": "record_key",
        }
        self.options = {
            "es.nodes": nodes,
            **dict(parse_qsl(query_string)),
            **index_options,
        }

    def upsert(self, documents: DataFrame) -> None:
        """Upsert each row using ``record_key`` as the document ID, so repeated writes are idempotent."""
        # Cast dates to strings; the connector would otherwise serialize them as epoch milliseconds.
        date_cols = {
            name: F.col(name).cast("string")
            for name, dtype in documents.dtypes
            if dtype == "date"
        }
        documents.withColumns(date_cols).write.format(self.FORMAT).options(
            **self.options
        ).mode("append").save()
