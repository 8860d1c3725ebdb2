"""Reference PNG and baseline JPEG codecs, written from the specifications to validate the JVM decoders."""

import struct
import zlib
from functools import cache

import numpy as np

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
_PNG_COLOUR_TYPES = {1: 0, 2: 4, 3: 2, 4: 6}
# Adam7 interlacing passes: (first row, row step, first column, column step).
_ADAM7 = (
    (0, 8, 0, 8),
    (0, 8, 4, 8),
    (4, 8, 0, 4),
    (0, 4, 2, 4),
    (2, 4, 0, 2),
    (0, 2, 1, 2),
    (1, 2, 0, 1),
)

_ZIGZAG = sorted(
    np.ndindex(8, 8),
    key=lambda cell: (sum(cell), cell[0] if sum(cell) % 2 else cell[1]),
)
_DCT_BASIS = np.cos(np.outer(np.arange(8) + 0.5, np.arange(8)) * np.pi / 8) / np.where(
    np.arange(8), 2, np.sqrt(8)
)


def png_chunk(chunk_type, data):
    return (
        struct.pack(">I", len(data))
        + chunk_type
        + data
        + struct.pack(">I", zlib.crc32(chunk_type + data))
    )


def encode_png(pixels, palette=None, depth=8, extra=b"", interlaced=False):
    """Encode an array of shape (height, width) or (height, width, channels) as a PNG."""
    pixels = np.atleast_3d(pixels)
    height, width, channels = pixels.shape
    colour_type = 3 if palette is not None else _PNG_COLOUR_TYPES[channels]
    passes = (
        [
            pixels[top::row_step, left::column_step]
            for top, row_step, left, column_step in _ADAM7
        ]
        if interlaced
        else [pixels]
    )
    scanlines = (
        scanline for pass_pixels in passes for scanline in pass_pixels if scanline.size
    )
    rows = (
        np.packbits(scanline) if depth == 1 else scanline.astype(f">u{depth // 8}")
        for scanline in scanlines
    )
    return (
        PNG_SIGNATURE
        + png_chunk(
            b"IHDR",
            struct.pack(
                ">IIBBBBB", width, height, depth, colour_type, 0, 0, interlaced
            ),
        )
        + (b"" if palette is None else png_chunk(b"PLTE", np.uint8(palette).tobytes()))
        + extra
        + png_chunk(
            b"IDAT", zlib.compress(b"".join(b"\0" + row.tobytes() for row in rows))
        )
        + png_chunk(b"IEND", b"")
    )


def jpeg_segment(marker, data):
    return bytes([0xFF, marker]) + struct.pack(">H", len(data) + 2) + data


def encode_solid_jpeg(width, height, levels, extra=b"", progressive=False):
    """Encode a JPEG with a constant level per component. Progressive mode needs only the first (DC) scan."""
    num_components = len(levels)
    frame_marker, last_coefficient, end_of_block = (
        (0xC2, 0, "") if progressive else (0xC0, 63, "0")
    )

    def encode_first_block(level):
        value = level - 128
        size = abs(value).bit_length()
        return (
            f"{size:04b}"
            + (
                f"{value if value > 0 else value + 2**size - 1:0{size}b}"
                if size
                else ""
            )
            + end_of_block
        )

    num_blocks = -(-width // 8) * -(-height // 8)
    bits = "".join(
        map(encode_first_block, levels)
    ) + f"0000{end_of_block}" * num_components * (num_blocks - 1)
    bits += "1" * (-len(bits) % 8)
    frame_header = struct.pack(">BHHB", 8, height, width, num_components)
    component_ids = range(1, num_components + 1)
    return (
        b"\xff\xd8"
        + extra
        + jpeg_segment(0xDB, b"\0" + b"\x08" * 64)
        + jpeg_segment(
            frame_marker,
            frame_header + b"".join(bytes([c, 17, 0]) for c in component_ids),
        )
        + jpeg_segment(0xC4, bytes([0, 0, 0, 0, 12, *[0] * 12, *range(12)]))
        + jpeg_segment(0xC4, bytes([16, 1, *[0] * 15, 0]))
        + jpeg_segment(
            0xDA,
            bytes(
                [
                    num_components,
                    *(byte for c in component_ids for byte in (c, 0)),
                    0,
                    last_coefficient,
                    0,
                ]
            ),
        )
        + int(bits, 2).to_bytes(len(bits) // 8).replace(b"\xff", b"\xff\0")
        + b"\xff\xd9"
    )


@cache
def decode(content):
    """Return an RGB array of shape (height, width, 3), or None for unrecognized, truncated or corrupt content."""
    if content.startswith(PNG_SIGNATURE):
        return _decode_png(content)
    return (
        _decode_jpeg(content)
        if content.startswith(b"\xff\xd8\xff") and content.endswith(b"\xff\xd9")
        else None
    )


def _decode_png(content):
    chunks, start = {}, 8
    while b"IEND" not in chunks:
        end = start + 12 + int.from_bytes(content[start : start + 4])
        chunk_type = content[start + 4 : start + 8]
        data = content[start + 8 : end - 4]
        if content[start:end] != png_chunk(chunk_type, data):
            return None
        chunks[chunk_type], start = chunks.get(chunk_type, b"") + data, end
    width, height, _, colour_type = struct.unpack(">IIBB", chunks[b"IHDR"][:10])
    channels = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}[colour_type]
    rows = [[0] * (width + 1) * channels]
    for filter_type, *scanline in (
        np.frombuffer(zlib.decompress(chunks[b"IDAT"]), np.uint8)
        .reshape(height, -1)
        .tolist()
    ):
        row = [0] * channels
        for i, value in enumerate(scanline):
            left, above, upper_left = row[i], rows[-1][i + channels], rows[-1][i]
            paeth = min(
                (left, above, upper_left),
                key=lambda candidate: abs(left + above - upper_left - candidate),
            )
            row.append(
                (value + (0, left, above, (left + above) // 2, paeth)[filter_type])
                % 256
            )
        rows.append(row)
    samples = np.array(rows)[1:, channels:].reshape(height, width, channels)
    if colour_type == 3:
        return np.array(list(chunks[b"PLTE"])).reshape(-1, 3)[samples[:, :, 0]]
    return samples[:, :, [0, 0, 0] if channels < 3 else [0, 1, 2]]


def _build_huffman_codes(table):
    codes, code, symbols = {}, 0, iter(table[16:])
    for length, count in enumerate(table[:16], 1):
        for _ in range(count):
            codes[f"{code:0{length}b}"], code = next(symbols), code + 1
        code *= 2
    return codes


def _read_coefficient(bits, codes):
    """Decode the next coefficient and return (preceding zero run length, value)."""
    code = ""
    while code not in codes:
        code += next(bits)
    run_length, size = divmod(codes[code], 16)
    value = int("0" + "".join(next(bits) for _ in range(size)), 2)
    return run_length, value if not size or value >> (size - 1) else value - 2**size + 1


def _decode_jpeg(content):
    quant_tables, huffman_tables, start, marker = {}, {}, 2, None
    while marker != 0xDA:
        marker = content[start + 1]
        end = start + 2 + int.from_bytes(content[start + 2 : start + 4])
        data, start = content[start + 4 : end], end
        if marker == 0xDB:
            quant_tables |= {
                data[offset]: data[offset + 1 : offset + 65]
                for offset in range(0, len(data), 65)
            }
        elif marker == 0xC0:
            height, width = struct.unpack(">HH", data[1:5])
            components = [
                (*divmod(data[offset + 1], 16), data[offset + 2])
                for offset in range(6, len(data), 3)
            ]
        while marker == 0xC4 and data:
            huffman_tables[data[0]], data = (
                _build_huffman_codes(data[1:]),
                data[17 + sum(data[1:17]) :],
            )
    bits = iter(
        "".join(f"{byte:08b}" for byte in content[start:-2].replace(b"\xff\0", b"\xff"))
    )
    mcu_width = 8 * components[0][0]
    mcu_height = 8 * components[0][1]
    planes = np.zeros((3, height + mcu_height, width + mcu_width))
    dc_values = [0] * len(components)
    for mcu_row, mcu_column in np.ndindex(
        -(-height // mcu_height), -(-width // mcu_width)
    ):
        for index, (h_sampling, v_sampling, quant_table_id) in enumerate(components):
            dc_table_id, ac_table_id = divmod(data[2 + 2 * index], 16)
            block_height = mcu_height // v_sampling
            block_width = mcu_width // h_sampling
            for row, column in np.ndindex(v_sampling, h_sampling):
                dc_values[index] += _read_coefficient(
                    bits, huffman_tables[dc_table_id]
                )[1]
                block, zigzag_index = np.zeros((8, 8)), 0
                block[0, 0] = dc_values[index] * quant_tables[quant_table_id][0]
                while zigzag_index < 63 and (
                    run_and_value := _read_coefficient(
                        bits, huffman_tables[16 + ac_table_id]
                    )
                ) != (0, 0):
                    zigzag_index += run_and_value[0] + 1
                    block[_ZIGZAG[zigzag_index]] = (
                        run_and_value[1] * quant_tables[quant_table_id][zigzag_index]
                    )
                top = mcu_row * mcu_height + row * block_height
                left = mcu_column * mcu_width + column * block_width
                # The JPEG standard specifies 8-bit output samples, so round and clip before colour conversion.
                samples = np.clip(np.rint(_DCT_BASIS @ block @ _DCT_BASIS.T), -128, 127)
                planes[index, top : top + block_height, left : left + block_width] = (
                    samples.repeat(block_height // 8, 0).repeat(block_width // 8, 1)
                )
    luma, cb, cr = planes[:, :height, :width]
    rgb = np.stack(
        [luma + 1.402 * cr, luma - 0.344136 * cb - 0.714136 * cr, luma + 1.772 * cb],
        axis=-1,
    )
    return np.clip(np.floor(rgb + 128.5), 0, 255).astype(int)
