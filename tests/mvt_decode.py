"""A small independent decoder of Mapbox Vector Tiles, for checking written tiles."""

from __future__ import annotations

import struct


def _varint(buf: bytes, i: int) -> tuple[int, int]:
    shift = value = 0
    while True:
        b = buf[i]
        i += 1
        value |= (b & 0x7F) << shift
        shift += 7
        if not b & 0x80:
            return value, i


def _fields(buf: bytes):
    i = 0
    while i < len(buf):
        key, i = _varint(buf, i)
        number, wire = key >> 3, key & 7
        if wire == 0:
            value, i = _varint(buf, i)
        elif wire == 1:
            value, i = buf[i:i + 8], i + 8
        elif wire == 2:
            size, i = _varint(buf, i)
            value, i = buf[i:i + size], i + size
        elif wire == 5:
            value, i = buf[i:i + 4], i + 4
        else:
            raise ValueError(f"wire type {wire}")
        yield number, wire, value


def _packed(buf: bytes) -> list[int]:
    out, i = [], 0
    while i < len(buf):
        v, i = _varint(buf, i)
        out.append(v)
    return out


def _unzig(n: int) -> int:
    return (n >> 1) ^ -(n & 1)


def decode_geometry(cmds: list[int]) -> list[list[tuple[int, int]]]:
    """Rings of a polygon geometry as lists of integer points (closing point omitted)."""
    rings, ring, x, y, i = [], [], 0, 0, 0
    while i < len(cmds):
        cid, count = cmds[i] & 7, cmds[i] >> 3
        i += 1
        if cid in (1, 2):
            for _ in range(count):
                x += _unzig(cmds[i])
                y += _unzig(cmds[i + 1])
                i += 2
                if cid == 1 and ring:
                    rings.append(ring)
                    ring = []
                ring.append((x, y))
        elif cid == 7:
            rings.append(ring)
            ring = []
    return rings


def decode_tile(tile: bytes) -> dict:
    """{'name', 'extent', 'features': [{'attrs', 'rings', 'type'}]} of the tile's single layer."""
    layers = [v for n, _, v in _fields(tile) if n == 3]
    assert len(layers) == 1
    name, extent, keys, values, raw = None, 4096, [], [], []
    for n, _, v in _fields(layers[0]):
        if n == 1:
            name = v.decode()
        elif n == 5:
            extent = v
        elif n == 3:
            keys.append(v.decode())
        elif n == 4:
            for vn, vw, vv in _fields(v):
                values.append(vv.decode() if vn == 1 else struct.unpack("<d", vv)[0] if vn == 3 else vv)
        elif n == 2:
            raw.append(v)
    features = []
    for f in raw:
        tags, geom, ftype = [], [], None
        for n, _, v in _fields(f):
            if n == 2:
                tags = _packed(v)
            elif n == 3:
                ftype = v
            elif n == 4:
                geom = _packed(v)
        attrs = {keys[tags[j]]: values[tags[j + 1]] for j in range(0, len(tags), 2)}
        features.append({"attrs": attrs, "rings": decode_geometry(geom), "type": ftype})
    return {"name": name, "extent": extent, "features": features}


def area2(ring: list[tuple[int, int]]) -> int:
    return sum(ring[i][0] * ring[(i + 1) % len(ring)][1] - ring[(i + 1) % len(ring)][0] * ring[i][1]
               for i in range(len(ring)))
