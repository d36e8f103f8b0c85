"""Idempotent load and refresh jobs that are safe to rerun after an interruption at any point."""
