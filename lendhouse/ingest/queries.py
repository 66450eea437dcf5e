"""Ingest text dumps from a data directory into `output_dir`, which defaults to the session's shared directory."""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from lendhouse.model.spec import REJECT_REASON, Table
from lendhouse.model.tables import APPLICATIONS, CLIENTS
from lendhouse.sources.scratch import resolve_output_folder
from lendhouse.sources.source import FolderSource
from lendhouse.sources.text_export import land_lines, filter_table_lines
from lendhouse.warehouse.stage import ValidatedTable
