"""Streaming jobs that update warehouse tables as files arrive in the landing zone.

Exports can arrive weeks late and out of order, so no job sets a watermark. Late rows are never
dropped, and results are independent of arrival order, batch size and restarts.
"""
