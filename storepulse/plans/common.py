"""Defaults shared by the ready-made queries."""

DEFAULT_DAY = "2024-03-10"
DEFAULT_KEYWORD = "red widget"
DEFAULT_CUTOFF = "2024-03-10 00:00:00"
DEFAULT_KEYWORDS = ("red widget", "手机", "running shoes", "Kettle", "蓝色 背包")
