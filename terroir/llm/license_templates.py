"""Wording of common licences and licence notices, with its variable parts marked.

``<<optional>> ... <<end>>`` encloses words that may be missing, and
``<<any 0-12>>`` stands for that many words of any kind (a name, a year, a
place of download). Everything else is mandatory.
"""

from __future__ import annotations

#: The shortest phrases that name a licence.
PHRASES = {
    "mit": "under the MIT License",
    "apache-2": "Apache License, Version 2",
    "cc-by-nc": "CC BY-NC",
}

_BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: <<any 0-1>> Redistributions of source code must retain the above copyright notice, this
list of conditions and the following disclaimer. <<any 0-1>> Redistributions in binary form must reproduce the above
copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials
provided with the distribution."""
_BSD_NAMES = """
<<any 0-1>> Neither the name of <<any 1-12>> nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission."""
_BSD_DISCLAIMER = """
This software is provided by <<any 1-12>> "as is" and any express or implied warranties, including, but not limited to,
the implied warranties of merchantability and fitness for a particular purpose are disclaimed."""

#: Whole licences and the notices that apply them.
NOTICES = [
    ("mit", """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice <<optional>> (including the next paragraph) <<end>> shall be included in all copies or
substantial portions of the Software. The software is provided "as is", without warranty of any kind, express or
implied, including but not limited to the warranties of merchantability, fitness for a particular purpose and
noninfringement."""),
    ("isc", """
Permission to use, copy, modify, and<<optional>>/or<<end>> distribute this software for any purpose with or without fee
is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""),
    ("bsd-2-clause", _BSD_CONDITIONS + _BSD_DISCLAIMER),
    ("bsd-3-clause", _BSD_CONDITIONS + _BSD_NAMES + _BSD_DISCLAIMER),
    ("apache-2", """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use <<any 1-3>> except in compliance with
the License. You may obtain a copy of the License at <<any 3-12>> Unless required by applicable law or agreed to in
writing, software distributed under the License is distributed on an "as is" basis, without warranties or conditions of
any kind, either express or implied."""),
    ("gpl-2", "under the <<optional>> terms of the <<end>> GNU General Public License, version 2"),
    ("gpl-3", "under the <<optional>> terms of the <<end>> GNU General Public License, version 3"),
    ("gpl-2", """
under the terms of the GNU General Public License as published by the Free Software Foundation; <<optional>> either
<<end>> version 2"""),
    ("gpl-3", """
under the terms of the GNU General Public License as published by the Free Software Foundation, <<optional>> either
<<end>> version 3"""),
    ("mpl-2", """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at"""),
    ("cc-by-nc", """
under a Creative Commons Attribution-NonCommercial <<any 0-2>> International <<optional>> Public <<end>> License"""),
    ("cc-by", "under a Creative Commons Attribution <<any 0-2>> International <<optional>> Public <<end>> License"),
    ("cc-by", "licensed under CC BY <<optional>> 4.0 <<end>>"),
    ("unlicense", "This is free and unencumbered software released into the public domain."),
]
