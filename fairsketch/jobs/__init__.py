"""End-to-end jobs that read input files and write reports. Run with ``python -m fairsketch``."""
