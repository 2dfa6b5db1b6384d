"""Send conversion events to an ad platform and keep a durable record of every batch."""
