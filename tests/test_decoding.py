"""Compare the JVM image decoders with reference decoders written from the specs. Corrupt files are synthetic."""

import gc
import hashlib
import struct
import subprocess
import sys
import zlib
from pathlib import Path

import numpy as np
import pytest

from hairline.functions import jvm
from hairline.functions.decoding import (
    decode_picture,
    image_format,
    is_valid_image,
    read_image_header,
)
from hairline.runtime import get_jvm_class
from tests.support import plain
from tests.support.codecs import (
    PNG_SIGNATURE,
    decode,
    encode_solid_jpeg,
    jpeg_segment,
    encode_png,
    png_chunk,
)
from tests.support.tables import create_files_df, collect_by_key, stopped_at

GREY_PIXELS = np.array([[0, 60, 255], [17, 128, 200]])
COLOUR_PIXELS = np.arange(18).reshape(2, 3, 3) * 14


def decode_all(spark, contents):
    columns = (
        decode_picture().alias("picture"),
        read_image_header().alias("header"),
        image_format().alias("format"),
    )
    rows = collect_by_key(
        create_files_df(spark, contents).select(
            "path", *columns, is_valid_image().alias("valid")
        ),
        "path",
    )
    assert all(
        row.pop("valid") == (row["picture"] is not None) for row in rows.values()
    )
    return rows


def to_pixel_array(row):
    picture = row["picture"]
    if picture is None:
        return None
    return (
        np.frombuffer(picture["rgb"], np.uint8)
        .reshape(picture["height"], picture["width"], 3)
        .astype(int)
    )


@pytest.mark.parametrize("source", ["tables", "odd"])
def test_png_matches_reference_exactly_and_jpeg_within_tolerance(
    spark, request, source
):
    contents = plain.contents(request.getfixturevalue(source))
    for path, row in decode_all(spark, contents).items():
        expected = decode(contents[path])
        if expected is None:
            assert row["picture"] is None, path
        else:
            assert np.abs(to_pixel_array(row) - expected).max() <= (
                0 if row["format"] == "png" else 2
            ), path


def test_all_colour_modes_decode_to_rgb(spark):
    grey_rgb = np.dstack([GREY_PIXELS] * 3)
    palette = np.array([[9, 8, 7], [200, 100, 0]])
    bits = GREY_PIXELS % 2
    cases = {
        "grey": (encode_png(GREY_PIXELS), grey_rgb),
        "grey with gamma": (
            encode_png(GREY_PIXELS, extra=png_chunk(b"gAMA", struct.pack(">I", 20000))),
            grey_rgb,
        ),
        "grey and alpha": (
            encode_png(np.dstack([GREY_PIXELS, 0 * GREY_PIXELS])),
            grey_rgb,
        ),
        "16-bit grey": (encode_png(GREY_PIXELS * 257, depth=16), grey_rgb),
        "1-bit grey": (encode_png(bits, depth=1), np.dstack([255 * bits] * 3)),
        "rgb": (encode_png(COLOUR_PIXELS), COLOUR_PIXELS),
        "rgb with a transparent colour": (
            encode_png(
                COLOUR_PIXELS, extra=png_chunk(b"tRNS", bytes([0, 0, 0, 14, 0, 28]))
            ),
            COLOUR_PIXELS,
        ),
        "rgba": (encode_png(np.dstack([COLOUR_PIXELS, GREY_PIXELS])), COLOUR_PIXELS),
        "16-bit rgb": (encode_png(COLOUR_PIXELS * 257, depth=16), COLOUR_PIXELS),
        "palette": (encode_png(bits, palette), palette[bits]),
        "palette with alpha": (
            encode_png(bits, palette, extra=png_chunk(b"tRNS", b"\0\x80")),
            palette[bits],
        ),
        "png with bytes after its end": (
            encode_png(COLOUR_PIXELS) + b"more",
            COLOUR_PIXELS,
        ),
        "grey jpeg": (encode_solid_jpeg(3, 2, [77]), np.full((2, 3, 3), 77)),
        "jpeg with bytes after its end": (
            encode_solid_jpeg(3, 2, [77]) + b"more",
            np.full((2, 3, 3), 77),
        ),
        "jpeg with fill bytes": (
            encode_solid_jpeg(3, 2, [77], extra=b"\xff\xff"),
            np.full((2, 3, 3), 77),
        ),
        "cmyk jpeg": (
            encode_solid_jpeg(
                3,
                2,
                [255, 100, 0, 204],
                extra=jpeg_segment(0xEE, b"Adobe\0\x64\0\0\0\0\0"),
            ),
            np.full((2, 3, 3), [204, 80, 0]),
        ),
    }
    for name, row in decode_all(
        spark, {name: content for name, (content, _) in cases.items()}
    ).items():
        assert np.array_equal(to_pixel_array(row), cases[name][1]), name


def test_interlaced_png_and_progressive_jpeg(spark):
    pixels = np.random.default_rng(0).integers(0, 256, (11, 13, 3))
    progressive = encode_solid_jpeg(24, 24, [77], progressive=True)
    rows = decode_all(
        spark,
        {
            "png": encode_png(pixels, interlaced=True),
            "jpeg": progressive,
            "cut": progressive[:-2],
        },
    )
    assert np.array_equal(to_pixel_array(rows["png"]), pixels)
    assert (
        np.array_equal(to_pixel_array(rows["jpeg"]), np.full((24, 24, 3), 77))
        and rows["cut"]["picture"] is None
    )


def test_png_with_bad_or_missing_zlib_checksum_is_invalid(spark):
    def build_png(pixels, mutate_idat):
        png = encode_png(pixels)
        compressed = zlib.compress(b"".join(b"\0" + row.tobytes() for row in pixels))
        return png[:33] + png_chunk(b"IDAT", mutate_idat(compressed)) + png[-12:]

    contents = {}
    for width in range(480, 520):
        pixels = np.random.default_rng(width).integers(0, 256, (1, width), np.uint8)
        contents[f"sound {width}"] = build_png(pixels, lambda data: data)
        contents[f"wrong {width}"] = build_png(
            pixels, lambda data: data[:-1] + bytes([data[-1] ^ 1])
        )
        contents[f"absent {width}"] = build_png(pixels, lambda data: data[:-4])
    valid_names = {
        name for name, row in decode_all(spark, contents).items() if row["picture"]
    }
    assert valid_names == {name for name in contents if name.startswith("sound")}


def test_colour_profile_is_not_applied(spark):
    colour_space_id = get_jvm_class("java.awt.color.ColorSpace").CS_LINEAR_RGB
    icc_profile = bytes(
        get_jvm_class("java.awt.color.ICC_Profile")
        .getInstance(colour_space_id)
        .getData()
    )
    icc_segment = jpeg_segment(0xE2, b"ICC_PROFILE\0\1\1" + icc_profile)
    levels = [60, 110, 150]
    rows = decode_all(
        spark,
        {
            "plain": encode_solid_jpeg(8, 8, levels),
            "profiled": encode_solid_jpeg(8, 8, levels, icc_segment),
        },
    )
    assert rows["profiled"]["picture"] == rows["plain"]["picture"] is not None


@pytest.mark.parametrize(
    "whole",
    [encode_png(COLOUR_PIXELS), encode_solid_jpeg(3, 2, [1, 2, 3])],
    ids=["png", "jpeg"],
)
def test_truncated_file_is_invalid_but_reports_dimensions_if_header_is_complete(
    spark, whole
):
    header_length = (
        33 if whole.startswith(PNG_SIGNATURE) else whole.index(b"\xff\xda") + 14
    )
    for length, row in decode_all(
        spark, {str(length): whole[:length] for length in range(len(whole))}
    ).items():
        assert row["picture"] is None, length
        assert row["header"] == (
            {"width": 3, "height": 2, "rgb": None}
            if int(length) >= header_length
            else None
        )


def test_any_corrupted_byte_invalidates_png(spark):
    png = encode_png(COLOUR_PIXELS)
    corrupted = {
        str(offset): png[:offset] + bytes([byte ^ 0x80]) + png[offset + 1 :]
        for offset, byte in enumerate(png)
    }
    assert not any(row["picture"] for row in decode_all(spark, corrupted).values())


def test_corrupted_jpeg_does_not_fail_job(spark):
    jpeg = encode_solid_jpeg(24, 24, [1, 2, 3])
    corrupted = {
        f"{offset}={value}": jpeg[:offset] + bytes([value]) + jpeg[offset + 1 :]
        for offset in range(len(jpeg))
        for value in (0, 0x7F, 0xFF)
    }
    assert decode_all(spark, corrupted).keys() == corrupted.keys()


def test_incomplete_pixel_data_is_invalid_despite_end_marker(spark):
    jpeg = encode_solid_jpeg(64, 64, [1, 2, 3])
    oversized_header = png_chunk(
        b"IHDR", struct.pack(">IIBBBBB", 40000, 30000, 8, 2, 0, 0, 0)
    )
    extra_row_header = png_chunk(b"IHDR", struct.pack(">IIBBBBB", 3, 3, 8, 2, 0, 0, 0))
    contents = {
        "jpeg": jpeg[:-40] + jpeg[-2:],
        "huge": PNG_SIGNATURE + oversized_header + encode_png(COLOUR_PIXELS)[33:],
        "short": PNG_SIGNATURE + extra_row_header + encode_png(COLOUR_PIXELS)[33:],
    }
    for row in decode_all(spark, contents).values():
        assert row["picture"] is None and row["header"] is not None


def test_oversized_image_passes_validation_but_raises_on_decode(spark):
    def build_black_png(height, num_rows):
        header = png_chunk(
            b"IHDR", struct.pack(">IIBBBBB", 13_400, height, 1, 0, 0, 0, 0)
        )
        return (
            PNG_SIGNATURE
            + header
            + png_chunk(b"IDAT", zlib.compress(bytes(1676 * num_rows), 1))
            + png_chunk(b"IEND", b"")
        )

    valid_png = build_black_png(13_400, 13_400)
    truncated_png = build_black_png(13_400, 13_399)
    validity_df = create_files_df(
        spark, {"sound": valid_png, "short": truncated_png}
    ).select("path", is_valid_image())
    assert dict(validity_df.collect()) == {"sound": True, "short": False}
    assert decode_all(spark, {"short": truncated_png})["short"]["picture"] is None
    with pytest.raises(Exception, match=hashlib.md5(valid_png).hexdigest()):
        create_files_df(spark, {"sound": valid_png}).repartition(1).select(
            decode_picture()
        ).collect()


FIRST_DECODE_SCRIPT = """
import sys
from pyspark.sql import functions as F
from hairline.functions.decoding import decode_picture
from hairline.runtime import build_session
settings = {"spark.master": "local[1]", "spark.sql.artifact.isolation.enabled": sys.argv[2]}
spark = build_session(settings=settings | {"spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1"})
content = F.when(F.col("id") == 0, F.lit(bytes.fromhex(sys.argv[1])))
print(spark.range(1).select(decode_picture(content)).first()[0].rgb.hex())
"""


def test_reader_works_in_fresh_jvms():
    commands = (
        [
            sys.executable,
            "-c",
            FIRST_DECODE_SCRIPT,
            encode_png(COLOUR_PIXELS).hex(),
            str(i == 0).lower(),
        ]
        for i in range(5)
    )
    processes = [
        subprocess.Popen(command, cwd=Path(__file__).parents[1], stdout=subprocess.PIPE)
        for command in commands
    ]
    outputs = [
        process.communicate(timeout=300)[0].decode().split()[-1]
        for process in processes
    ]
    assert outputs == [COLOUR_PIXELS.astype(np.uint8).tobytes().hex()] * 5


def test_failed_reader_install_does_not_affect_later_jobs(spark):
    with stopped_at(jvm.Location, "write"):
        jvm.JavaSource("PictureReader").instance()
    gc.collect()
    get_jvm_class("java.lang.System").gc()
    assert spark.range(7).repartition(2).count() == 7
    assert decode_all(spark, {"a": encode_png(GREY_PIXELS)})["a"]["picture"]
