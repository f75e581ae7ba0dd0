"""Texts of common licenses and of the notices that refer to them."""

import re
from importlib import resources

# Licenses with a file of their whole text, and a term of it that similar licenses lack.
WHOLE_TEXTS = {
    "Apache-2.0": "Derivative Works", "CC0-1.0": "Affirmer", "GPL-2.0": "the Program",
    "GPL-3.0": "Use with the GNU Affero General Public License", "LGPL-2.0": "Library General Public License",
    "LGPL-2.1": "Lesser General Public License", "LGPL-3.0": "Combined Work", "MPL-1.1": "Covered Code", "MPL-2.0": "Covered Software",
}
GNU = (
    ("GPL-2.0", "General Public", "2"), ("GPL-3.0", "General Public", "3"), ("AGPL-3.0", "Affero General Public", "3"),
    ("LGPL-2.0", "Library General Public", "2"), ("LGPL-2.1", "Lesser General Public", "2.1"), ("LGPL-3.0", "Lesser General Public", "3"),
)
CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def _whole_text(name: str, term: str) -> str:
    text = (resources.files("metroscope.llm") / "licenses" / f"{name}.txt").read_text("utf-8")
    return re.sub(r"\s+".join(term.split()), r"{\g<0>}", text)


# Each entry: license identifier, text to look for.  Words in braces tell it from similar ones.
LICENSE_TEXTS = (
    ("MIT", """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation
the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS
IN THE SOFTWARE."""),
    ("ISC", """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies."""),
    ("BSD-3-Clause", """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution.
Neither the name of the copyright holder nor the names of its contributors may be used to {endorse or promote}
products derived from this software without specific prior written permission."""),
    ("Apache-2.0", """
Licensed under the {Apache License, Version 2.0} (the "License"); you may not use this file except in compliance
with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"""),
    ("Apache-2.0", "Licensed under the {Apache License, Version 2.0}."),
    ("MIT", "Released under the {MIT License}."),
    ("BSD-2-Clause", """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution."""),
    ("MPL-2.0", """
This Source Code Form is subject to the terms of the {Mozilla Public License, v. 2.0}. If a copy of the MPL was not
distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""),
    ("MPL-2.0", "Licensed under the {Mozilla Public License, version 2.0}."),
    ("CC0-1.0", "Licensed under {CC0 1.0}."),
    *((name, f"This work is licensed under the {{GNU {kind} License, version {version}}}.") for name, kind, version in GNU),
    *((name, f"""
This program is free software: you can redistribute it and/or modify it under the terms of the {{GNU {kind} License}}
as published by the Free Software Foundation, either {{version {version} of}} the License, or (at your option) any later
version.""") for name, kind, version in GNU),
    *((f"CC-{code}-{version}", f"Licensed under {{CC {code} {version}}}.") for code in CREATIVE_COMMONS for version in ("4.0", "3.0")),
    *((f"CC-{code}-{version}", f"This work is licensed under a {{Creative Commons {title} {version}}} {area} License.")
      for code, title in CREATIVE_COMMONS.items() for version, area in (("4.0", "International"), ("3.0", "Unported"))),
    *((name, _whole_text(name, term)) for name, term in WHOLE_TEXTS.items()),
)
