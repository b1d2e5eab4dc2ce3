"""Streaming jobs that incrementally update workspace tables as files arrive."""
