"""Allow or block pages by URL, using only built-in Spark functions."""

from cardsift.llm.urls.addresses import split_url
from cardsift.llm.urls.reputation import host_reputation, judge_urls
from cardsift.llm.urls.rules import ALLOW, BLOCK, Rule, read_rules, rule_table
from cardsift.llm.urls.suffixes import common_suffixes, read_suffix_list, with_domains

__all__ = [
    "ALLOW",
    "BLOCK",
    "Rule",
    "common_suffixes",
    "host_reputation",
    "judge_urls",
    "read_rules",
    "read_suffix_list",
    "rule_table",
    "split_url",
    "with_domains",
]
