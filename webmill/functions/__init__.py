"""Reusable column expressions (text, vectors), all JVM-side built-ins."""
