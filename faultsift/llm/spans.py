"""Replace spans of document text found by a scan."""

from codecs import BOM_UTF32_BE

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    col,
    concat,
    decode,
    encode,
    lit,
    size,
    transform,
    when,
    zip_with,
)

from faultsift.llm.frames import sanitize_text


def replace_spans(docs: DataFrame, spans: Column, marker: str) -> DataFrame:
    """Replace each span of ``text`` with ``marker``, and update ``n_chars`` if the column exists.

    ``spans`` must be sorted and non-overlapping, with ``start`` and ``end`` in code points. Rows
    without spans are unchanged. Runtime is linear in text length, regardless of the span count.
    """
    text = sanitize_text("text")
    has_spans = size(spans) > 0
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], F.length(text))
    replaced = array_join(_extract_substrings(text, starts, ends), marker)
    docs = docs.withColumn("text", when(has_spans, replaced).otherwise(col("text")))
    if "n_chars" not in docs.columns:
        return docs
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return docs.withColumn("n_chars", when(has_spans, length).otherwise(col("n_chars")))


def _extract_substrings(text: Column, starts: Column, ends: Column) -> Column:
    """Return the substrings of ``text`` between pairs of code point offsets.

    Each UTF-8 substring call scans from the start of the text, so this slices one UTF-32 copy
    instead. Each slice gets a byte order mark; otherwise decoding would strip a leading U+FEFF.
    """

    def extract_slices(utf32_bytes: Column) -> Column:
        def decode_slice(start: Column, end: Column) -> Column:
            content = utf32_bytes.substr(4 * start + 1, 4 * (end - start))
            return decode(concat(lit(BOM_UTF32_BE), content), "UTF-32")

        return zip_with(starts, ends, decode_slice)

    # Bind the UTF-32 copy to a lambda argument so it is evaluated only once.
    return transform(array(encode(text, "UTF-32")), extract_slices)[0]
