"""Path rules: log-tree layout, project identity and directory encoding.

A log tree stores one directory per project (named after the encoded working
directory) and one ``<session-id>.jsonl`` file per session directly inside it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SESSION_SUFFIX = ".jsonl"


def file_name_in_dir(file_path: Column, project_dir: Column) -> Column:
    """The path of a file below its project directory."""
    return F.substring(file_path, F.length(project_dir) + 2, 1 << 30)


def is_session_file(file_name: Column) -> Column:
    """A session file lies directly in its project directory and ends in ``.jsonl``."""
    return (~file_name.contains("/")) & file_name.endswith(SESSION_SUFFIX) & (F.length(file_name) > 0)


def session_stem(file_name: Column) -> Column:
    """The file name without ``.jsonl``: the session id."""
    return F.substring(file_name, F.lit(1), F.length(file_name) - len(SESSION_SUFFIX))


def session_id_of(file_path: Column, project_dir: Column) -> Column:
    """Session id of a log line's file, or NULL for nested or non-session files."""
    name = file_name_in_dir(file_path, project_dir)
    return F.when(file_path.startswith(F.concat(project_dir, F.lit("/"))) & is_session_file(name), session_stem(name))


def _path_parts(cwd: Column, home: str) -> Column:
    home = home.rstrip("/") or "/"
    expanded = F.when(cwd.startswith("~"), F.concat(F.lit(home), F.substring(cwd, 2, 1 << 30))).otherwise(cwd)
    # The home prefix is removed as plain text, so with home /home/u the
    # path /home/u2/x keeps "2" as its first segment.
    stripped = F.when(expanded.startswith(home), F.substring(expanded, len(home) + 1, 1 << 30)).otherwise(expanded)
    return F.filter(F.split(stripped, "/"), lambda s: s != "")


def project_name_of(cwd: Column, home: str) -> Column:
    """Last non-empty segment of the working directory below home ('' if none)."""
    parts = _path_parts(cwd, home)
    return F.coalesce(F.try_element_at(parts, F.lit(-1)), F.lit(""))


def domain_path_of(cwd: Column, home: str) -> Column:
    """The segments before the project name, joined by '/' ('' for the root domain)."""
    parts = _path_parts(cwd, home)
    return F.array_join(F.slice(parts, F.lit(1), F.greatest(F.size(parts) - 1, F.lit(0))), "/")


def project_id_of(domain_path: Column, project_name: Column) -> Column:
    """``domain::name``; the root domain gives ``::name``."""
    return F.concat(domain_path, F.lit("::"), project_name)


def encode_project_dir(cwd: Column) -> Column:
    """Directory name of a working directory: every '/' becomes '-' (lossy)."""
    return F.translate(cwd, "/", "-")


def split_project_path(cwd: Column, home: str) -> tuple[Column, Column, Column]:
    """(domain_path, project_name, project_id) of a working directory."""
    domain = domain_path_of(cwd, home)
    name = project_name_of(cwd, home)
    return domain, name, project_id_of(domain, name)
