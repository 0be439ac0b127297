"""Byte-level BPE: encoding, compressed token shards, and incremental token counts."""
