"""Structured Streaming jobs: payloads into the stage, and the stage into the vault."""
