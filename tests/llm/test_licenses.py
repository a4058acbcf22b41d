"""Licences from notices and from directories above, on a made-up tree of files."""

from __future__ import annotations

from formaflow.llm.licenses import RESERVED, find_licences, known_notices
from tests.llm.conftest import ODD_TEXTS


def test_notices_and_inheritance(spark):
    filler = "Some words about public version under\nterms of the source, licensed to nobody.\n"
    files = [("a/LICENSE", filler * 50 + "Licensed under the Apache License, Version 2.0."), ("a/b/c/code.py", filler), ("a/b/own.py", "# Released under the MIT License\n" + filler),
             ("a/b/d/COPYING.txt", "This work is licensed under the GNU General Public License, version 3."), ("a/b/d/e/f.py", None), ("a/b/d/g.py", ""),
             ("z/f.py", filler), ("ab/f.py", filler), ("z/cc.txt", "Licensed under CC BY-NC 4.0."), ("f.py", filler), (None, "Released under the MIT License.")]
    files += [(f"odd/{i}", t) for i, t in enumerate(ODD_TEXTS)]
    df = spark.createDataFrame([(*f, 1) for f in files + files[:2]], "path string, text string, license int")
    got = {r.path: (r.license, r.inherited_from) for r in find_licences(df, known_notices(spark)).collect()}
    want = dict.fromkeys((f[0] for f in files), (None, None)) | {
        "a/LICENSE": ("Apache-2.0", None), "a/b/c/code.py": ("Apache-2.0", "a"), "a/b/own.py": ("MIT", None),
        "a/b/d/COPYING.txt": ("GPL-3.0", None), "a/b/d/e/f.py": ("GPL-3.0", "a/b/d"), "a/b/d/g.py": ("GPL-3.0", "a/b/d"),
        "z/cc.txt": ("CC-BY-NC-4.0", None)}
    assert got == want
    assert find_licences(df.limit(0), known_notices(spark)).count() == 0
    assert find_licences(df, known_notices(spark).limit(0)).filter("license IS NOT NULL").count() == 0


def test_reserved_rights_and_more_licences(spark):
    bsd = "Copyright (c) 2020, A. Author\nAll rights reserved.\n\nRedistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met:\n"
    clause = "3. Neither the name of the copyright holder nor the names of its contributors\n   may be used to endorse or promote products derived from this software\n"
    want = {"a/LICENSE": ("Licensed under the Apache License, Version 2.0.", "Apache-2.0", None),
            "a/closed.txt": ("Some words.\nAll rights reserved.", RESERVED, None), "a/open.txt": ("Some words.", "Apache-2.0", "a"),
            "b/COPYING": ("All rights reserved.", RESERVED, None), "b/c/f.py": ("Some words.", RESERVED, "b"),
            "two": (bsd, "BSD-2-Clause", None), "three": (bsd + clause, "BSD-3-Clause", None),
            "lgpl": ("This work is licensed under the GNU Lesser General Public License, version 3.", "LGPL-3.0", None),
            "isc": ("Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted", "ISC", None)}
    files = spark.createDataFrame([(path, text) for path, (text, _, _) in want.items()], "path string, text string")
    got = {r.path: (r.license, r.inherited_from) for r in find_licences(files, known_notices(spark)).collect()}
    assert got == {path: found for path, (_, *found) in want.items() for found in [tuple(found)]}
