"""Structured Streaming jobs. Each resumes from its checkpoint on restart, without losing or duplicating output."""
