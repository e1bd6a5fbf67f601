"""Fault-tolerant writes that are safe against interrupted jobs, executor loss and reruns."""
