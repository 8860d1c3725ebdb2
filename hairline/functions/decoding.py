"""JVM-side decoding of JPEG and PNG images stored in binary columns.

Spark's image data source uses the JVM's decoders but only reads standalone files. PictureReader.java
exposes the same decoders as a UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, substring, when

from hairline.functions.jvm import JavaSource, call_udf

IMAGE_SCHEMA = "struct<width: int, height: int, rgb: binary>"

# Magic bytes for each file format.
SIGNATURES = {"jpeg": b"\xff\xd8\xff", "png": b"\x89PNG\r\n\x1a\n"}

_IMAGE_READER = JavaSource("PictureReader")


def _read_image(content: Column | str, mode: str) -> Column:
    content = col(content) if isinstance(content, str) else content
    return call_udf(
        "read_picture", _IMAGE_READER.instance(), IMAGE_SCHEMA, content, lit(mode)
    )


def decode_picture(content: Column | str = "content") -> Column:
    """Decode a JPEG or PNG into width, height and 8-bit RGB pixels; null if truncated, corrupt or another format.

    Greyscale and palette images are expanded to RGB, alpha is dropped, and no gamma or colour profile is applied.
    A valid image that decodes to more than 512 MB raises an error with the file's MD5 instead of returning null.
    """
    return _read_image(content, "pixels")


def is_valid_image(content: Column | str = "content") -> Column:
    """Check for a complete, uncorrupted JPEG or PNG of any size. Reads every pixel but uses minimal memory."""
    return _read_image(content, "check").isNotNull()


def read_image_header(content: Column | str = "content") -> Column:
    """Read width and height from the header without decoding or validating pixels; null if the header is invalid."""
    return _read_image(content, "header")


def image_format(content: Column | str = "content") -> Column:
    """Detect the format from the magic bytes: jpeg, png or other."""
    matches = (
        when(substring(content, 1, len(magic)) == lit(magic), name)
        for name, magic in SIGNATURES.items()
    )
    return coalesce(*matches, lit("other"))
