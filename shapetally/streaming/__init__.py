"""Structured Streaming jobs."""

from shapetally.streaming.intake import intake_submissions
from shapetally.streaming.requests import emit_requests, requests_from_messages, serve_requests

__all__ = ["emit_requests", "intake_submissions", "requests_from_messages", "serve_requests"]
