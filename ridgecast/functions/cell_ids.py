"""SQL expressions for bitwise operations on H3 cell ids.

An id has bit 59 set, the resolution in bits 52-55, the base cell in bits 45-51 and then fifteen
3-bit digits: 0 to 6 up to the cell's resolution, and 7 for the unused digits after it.
"""

BASE_CELLS = 122
FINEST_RESOLUTION = 15

# Pentagon base cells. Their descendants never have 1 as the first non-zero digit.
PENTAGONS = (4, 14, 24, 38, 49, 58, 63, 72, 83, 97, 107, 117)

_CELL_MODE = f"{1 << 59}L"
_RESOLUTION_MASK = f"{15 << 52}L"
_DIGITS_MASK = f"{(1 << 45) - 1}L"
_DIGIT_LOW_BITS_MASK = f"{int('001' * FINEST_RESOLUTION, 2)}L"


def _unused_bit_count(res: str | int) -> str:
    return f"(45 - 3 * ({res}))"


def _unused_bits_mask(res: str | int) -> str:
    return f"(shiftleft(1L, {_unused_bit_count(res)}) - 1)"


def resolution(cell: str) -> str:
    """Extract the resolution from a cell id."""
    return f"int(shiftright({cell}, 52) & 15)"


def base_cell(cell: str) -> str:
    """Extract the base cell number from a cell id."""
    return f"int(shiftright({cell}, 45) & 127)"


def digit(cell: str, res: str | int) -> str:
    """Extract the index digit at resolution ``res``, which is 7 if ``res`` is finer than the cell's resolution."""
    return f"int(shiftright({cell}, {_unused_bit_count(res)}) & 7)"


def used_digits(cell: str) -> str:
    """Extract the index digits up to the cell's resolution as a single octal number."""
    return f"shiftright({cell} & {_DIGITS_MASK}, {_unused_bit_count(resolution(cell))})"


def ancestor(cell: str, res: str | int) -> str:
    """Return the ancestor of ``cell`` at the coarser resolution ``res``."""
    return f"(({cell} & ~{_RESOLUTION_MASK}) | shiftleft(bigint({res}), 52) | {_unused_bits_mask(res)})"


def from_base_cell(base_cell_number: str) -> str:
    """Return the resolution-0 id of a base cell."""
    return (
        f"({_CELL_MODE} | shiftleft(bigint({base_cell_number}), 45) | {_DIGITS_MASK})"
    )


def descendant(cell: str, res: str | int, ordinal: str, max_levels: int) -> str:
    """Return descendant number ``ordinal`` of ``cell`` at ``res``, which is at most ``max_levels`` finer.

    For a difference of n levels, ordinals are in [0, 7^n). For a pentagon, some ordinals produce invalid
    ids, which ``in_deleted_pentagon_sector`` detects.
    """
    octal = " + ".join(
        f"({ordinal}) div {7**position}L % 7 * {8**position}L"
        for position in range(max_levels)
    )
    prefix_bits = (
        f"{cell} & ~({_RESOLUTION_MASK} | {_unused_bits_mask(resolution(cell))})"
    )
    digits = f"shiftleft({octal or '0L'}, {_unused_bit_count(res)})"
    return f"(({prefix_bits}) | shiftleft(bigint({res}), 52) | {digits} | {_unused_bits_mask(res)})"


def in_deleted_pentagon_sector(cell: str) -> str:
    """Check whether an id is in the deleted sixth sector of a pentagon.

    The first non-zero digit is 1 if and only if the highest set bit is the low bit of a digit.
    """
    digits = used_digits(cell)
    leading_digit_is_one = (
        f"({digits} & {_DIGIT_LOW_BITS_MASK}) > ({digits} & ~{_DIGIT_LOW_BITS_MASK})"
    )
    return f"({base_cell(cell)} IN {PENTAGONS} AND {leading_digit_is_one})"


def is_valid_cell(value: str) -> str:
    """Check whether an integer is a valid H3 cell id."""
    digits = used_digits(value)
    unused_mask = _unused_bits_mask(resolution(value))
    invalid_digits = f"{digits} & shiftright({digits}, 1) & shiftright({digits}, 2) & {_DIGIT_LOW_BITS_MASK}"
    return (
        f"(shiftright({value}, 56) = 8 AND {base_cell(value)} < {BASE_CELLS}"
        f" AND ({value} & {unused_mask}) = {unused_mask} AND ({invalid_digits}) = 0 AND NOT {in_deleted_pentagon_sector(value)})"
    )


def from_hex(text: str) -> str:
    """Parse 15 hexadecimal digits, allowing surrounding spaces and one leading zero; null if malformed."""
    return rf"if({text} RLIKE r'\A *0?[0-9a-fA-F]{{15}} *\z', bigint(conv(trim({text}), 16, 10)), NULL)"


def to_hex(cell: str) -> str:
    """Format an id as lowercase hexadecimal without leading zeros."""
    return f"lower(hex({cell}))"


def id_block(cell: str, bits: int) -> str:
    """Return an order-preserving bucket number shared by at most 2^bits cells of the same resolution."""
    return (
        f"shiftright({cell}, least({_unused_bit_count(resolution(cell))} + {bits}, 52))"
    )


def rank(cell: str) -> str:
    """Return the cell's zero-based rank among valid ids of its resolution, so consecutive cells differ by one.

    The rank is the base cell and digits interpreted in base 7, minus the smaller ids in deleted pentagon sectors.
    """

    def deleted_id_count(levels: str) -> str:
        return f"((bigint(pow(7, {levels})) - 1) DIV 6)"

    base = base_cell(cell)
    digits = f"conv({used_digits(cell)}, 10, 8)"
    preceding_pentagons = " + ".join(
        f"int({base} > {pentagon})" for pentagon in PENTAGONS
    )
    deleted_in_base = f"if({base} IN {PENTAGONS} AND {used_digits(cell)} > 0, {deleted_id_count(f'length({digits})')}, 0)"
    raw_rank = (
        f"{base} * bigint(pow(7, {resolution(cell)})) + bigint(conv({digits}, 7, 10))"
    )
    return f"({raw_rank} - ({preceding_pentagons}) * {deleted_id_count(resolution(cell))} - {deleted_in_base})"
